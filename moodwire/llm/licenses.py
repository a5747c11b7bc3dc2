"""Detect license notices and texts in documents, using only native Spark expressions.

Each text is split into overlapping windows of eight three-word shingles. Every window and template
gets a MinHash signature, and those that share an LSH band become candidate pairs. Each candidate is
verified by computing the exact containment of the template's shingles in the surrounding passage.

Each band is a single MinHash value, because a notice may be only three words long. Suppose a
passage contains a fraction ``c`` of a template's ``m`` shingles. The template's minimum is among
them with probability ``c``, and is then also the minimum of an enclosing window with probability at
least ``m / (m + 7)``. This bound holds however the passage was edited, and determines the number of
bands.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.license_templates import TEMPLATES, LicenseTemplate

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STRIDE = 6
# Maximum passage length as a multiple of the template length, to allow for insertions.
MATCH_LENGTH_FACTOR = 1.25
# Templates are broadcast in groups of this many characters, with one scan per group.
BROADCAST_CHARS = 4 * 2**20


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per document and matching license template.

    The columns are ``doc_id``, ``license``, ``template``, ``containment`` and ``near_word``, the
    approximate word offset of the best match (the earliest on ties). Matching ignores case,
    punctuation and line breaks. A passage that reaches ``min_containment`` is missed with
    probability at most ``false_negative_rate``; passages below the threshold are never reported.

    Null texts, empty texts and empty input produce no rows. Rows with the same id, including null,
    count as one document. Extra columns are ignored. Only verified matches are shuffled.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    group_matches = (
        _find_verified_matches(
            docs,
            _build_template_table(docs.sparkSession, group),
            min_containment,
            false_negative_rate,
        )
        for group in _group_templates_for_broadcast(templates)
    )
    best_match = F.max(
        F.struct("containment", (-F.col("start")).alias("earliness"))
    ).alias("best")
    matches = (
        reduce(DataFrame.union, group_matches)
        .groupBy("doc_id", "license", "template")
        .agg(best_match)
    )
    return matches.selectExpr(
        "doc_id",
        "license",
        "template",
        "best.containment",
        "-best.earliness AS near_word",
    )


def license_report(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return the sorted ``licenses`` and maximum ``containment`` per ``doc_id``, including null."""
    matches = find_licenses(docs, templates).select("doc_id", "license", "containment")
    return (
        matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )


def compute_num_bands(
    template_shingles: int, min_containment: float, false_negative_rate: float
) -> int:
    """Return the LSH band count that meets ``false_negative_rate`` for templates this size or larger."""
    collision_prob = (
        min_containment * template_shingles / (template_shingles + WINDOW_SHINGLES - 1)
    )
    return math.ceil(math.log(false_negative_rate) / math.log(1 - collision_prob))


def _find_verified_matches(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float,
    false_negative_rate: float,
) -> DataFrame:
    """Find candidate matches with LSH, then verify their containment and markers.

    Windowing, banding, lookups and verification run in one whole-stage codegen loop that never
    copies the shingles.
    """
    min_shingles = templates.agg(F.min(F.size("wanted"))).first()[0]
    if not min_shingles:
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    bands = range(compute_num_bands(min_shingles, min_containment, false_negative_rate))
    salt = F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in bands)))

    minhash = F.array_min(
        F.transform("wanted", lambda shingle: _permute_hash(F.xxhash64(shingle)))
    )
    lsh_index = templates.withColumn("salt", salt).select(
        minhash.alias("band"), "number"
    )

    tokenized = docs.select("doc_id", _words(F.col("text")).alias("words"))
    shingled = tokenized.select("doc_id", _shingles(F.col("words")).alias("shingles"))
    window_starts = F.sequence(F.lit(0), F.size("shingles"), F.lit(WINDOW_STRIDE))
    hash_cols = {
        f"hash_{offset}": F.xxhash64(F.get("shingles", F.col("start") + offset))
        for offset in range(WINDOW_SHINGLES)
    }
    windows = shingled.withColumn("start", F.explode(window_starts)).withColumns(
        hash_cols
    )
    band = F.least(*(_permute_hash(F.col(name)) for name in hash_cols))
    banded = windows.withColumn("salt", salt).withColumn("band", band)
    candidates = banded.join(F.broadcast(lsh_index), "band").join(
        F.broadcast(templates), "number"
    )

    passage_start = F.greatest(F.col("start") - F.col("reach"), F.lit(0))
    passage = F.slice(
        "shingles", passage_start + 1, 2 * F.col("reach") + WINDOW_SHINGLES
    )
    containment = F.size(F.array_intersect("wanted", passage)) / F.size("wanted")
    has_marker = F.size(F.array_except("marker", passage)) == 0
    return candidates.filter((containment >= min_containment) & has_marker).select(
        "doc_id", "license", "template", containment.alias("containment"), "start"
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    literals = (
        F.struct(
            *(F.lit(value).alias(field) for field, value in template._asdict().items())
        )
        for template in templates
    )
    rows = spark.range(1, numPartitions=1).select(F.posexplode(F.array(*literals)))
    tokenized = rows.withColumns(
        {name: _words(F.col("col")[name]) for name in ("text", "marker")}
    )
    return tokenized.select(
        F.col("pos").alias("number"),
        "col.license",
        F.col("col.name").alias("template"),
        F.array_distinct(_shingles(F.col("text"))).alias("wanted"),
        _shingles(F.col("marker")).alias("marker"),
        F.ceil(F.size("text") * MATCH_LENGTH_FACTOR).cast("int").alias("reach"),
    )


def _group_templates_for_broadcast(
    templates: Sequence[LicenseTemplate],
) -> Iterator[list[LicenseTemplate]]:
    group, group_chars = [], 0
    for template in templates:
        if group and group_chars + len(template.text) > BROADCAST_CHARS:
            yield group
            group, group_chars = [], 0
        group.append(template)
        group_chars += len(template.text)
    yield group


def _words(text: Column) -> Column:
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("licence"), F.lit("license")
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    num_shingles = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    return F.transform(
        F.array_repeat(F.lit(0), num_shingles),
        lambda _, start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(SHINGLE_WORDS))
        ),
    )


def _permute_hash(shingle_hash: Column) -> Column:
    """Apply the band's MinHash permutation by rehashing with the row's ``salt``."""
    return F.xxhash64(shingle_hash.bitwiseXOR(F.col("salt")))
