import random
import re

import pytest

from moodwire.llm import licenses, queries
from moodwire.llm.license_templates import TEMPLATES, LicenseTemplate
from moodwire.llm.licenses import compute_num_bands, find_licenses, license_report
from tests.helpers import get_physical_plan, rows
from tests.llm import plain
from tests.llm.samples import documents, replace_words, prose, table_rows


def shingles(text):
    return set(plain.windows(re.findall(r"[^\W_]+", (text or "").lower()), 3))


def brute_force_containment(text, templates=TEMPLATES):
    """Return the containment score of each matching template, computed by brute force."""
    text_shingles, matches = shingles(text), {}
    for template in templates:
        containment = len(text_shingles & shingles(template.text)) / len(
            shingles(template.text)
        )
        if containment >= 0.8 and shingles(template.marker) <= text_shingles:
            matches[template] = containment
    return matches


def test_license_scan_matches_brute_force(spark, corpus):
    expected = {}
    for doc_id, text in table_rows(corpus):
        expected.setdefault(doc_id, set()).update(
            template.license for template in brute_force_containment(text)
        )
    actual = rows(queries.license_scan(spark, corpus), "doc_id", "licenses")
    assert actual == plain.sort_rows(
        (n, ",".join(sorted(names))) for n, names in expected.items()
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(n, n)} {template.text.upper()}. {prose(n)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = rows(license_report(documents(spark, texts)), "doc_id", "licenses")
    assert actual == [(n, [template.license]) for n, template in enumerate(TEMPLATES)]


def test_detects_edited_passages_meeting_threshold_across_template_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "BROADCAST_CHARS", 600)
    rng = random.Random(0)
    # These licenses are synthetic.
    templates = [
        LicenseTemplate(f"L{size}", "text", prose(size, size)) for size in (4, 40, 150)
    ]
    texts = [
        f"{prose(1000 + n, n % 13)} {replace_words(template.text, *rng.sample(range(150), n % 16))}"
        for n, template in enumerate(templates * 40)
    ]
    expected = [
        (n, template.license, containment)
        for n, text in enumerate(texts)
        for template, containment in brute_force_containment(text, templates).items()
    ]
    matches_df = find_licenses(documents(spark, texts), templates)
    assert rows(matches_df, "doc_id", "license", "containment") == expected
    assert 60 < len(expected) < 120


def test_short_templates_need_more_bands():
    assert (compute_num_bands(1, 0.8, 1e-4), compute_num_bands(100, 0.8, 1e-4)) == (
        88,
        7,
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            documents(spark, ["a"]), [LicenseTemplate("L", "text", "two words")]
        )


def test_license_scan_uses_only_broadcast_joins_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(queries.license_scan(spark, small_dir))
    assert not re.search("Python|Arrow|SortMergeJoin|NestedLoop|Cartesian", plan)
