"""Detect and mask personal data (PII) using rules and a weakly supervised classifier.

Well-formed e-mail and IPv4 addresses, card numbers and international phone numbers are matched by
high-confidence rules. Everything else is classified from labeler votes: spelled-out e-mail
addresses, IPv6 addresses, mistyped cards, local phone numbers, bank accounts, social security
numbers, keys, names and street addresses.
"""

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.batches import (
    batch_udf,
    to_struct_array,
    sanitized_text,
    with_struct_fields,
)
from moodwire.llm.personal_patterns import find_high_confidence_spans
from moodwire.llm.span_classifier import SpanClassifier
from moodwire.llm.span_labelers import ENTITY_TYPES, find_candidates

_KIND_ORDER = {
    entity_type.name: index for index, entity_type in enumerate(ENTITY_TYPES)
}
_SPAN_FIELDS = (
    "kind string, start bigint, end bigint, is_certain boolean, chance double"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "is_certain": "bool",
        "chance": "double",
    }
)
_CANDIDATE_VOTES_FIELDS = "kind string, votes array<int>, features array<int>"
_CANDIDATE_VOTES_TYPE = pa.struct(
    {"kind": "string"} | dict.fromkeys(("votes", "features"), pa.list_(pa.int32()))
)


@dataclass(frozen=True)
class PersonalDataModel:
    """PII detector with one classifier per entity type.

    A candidate span needs at least one positive vote and a probability above ``min_chance``.
    """

    classifiers: dict[str, SpanClassifier] = field(default_factory=dict)
    min_chance: float = 0.5

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's PII spans and its masked text, which is null if there are no spans."""
        spans_by_row = [[] for _ in range(len(texts))]
        for row, kind, start, end in find_high_confidence_spans(texts):
            spans_by_row[row].append((kind, start, end, True, 1.0))
        by_kind = defaultdict(list)
        for candidate in find_candidates(texts):
            if max(candidate.votes) > 0:
                by_kind[candidate.kind].append(candidate)
        for kind, candidates in by_kind.items():
            rows, _, starts, ends, votes, features = zip(*candidates)
            classifier = self.classifiers.get(kind, SpanClassifier())
            probabilities = classifier.chances(
                np.array(votes), np.array(features)
            ).round(6)
            for row, start, end, probability in zip(rows, starts, ends, probabilities):
                if probability > self.min_chance:
                    spans_by_row[row].append((kind, start, end, False, probability))
        spans_by_row = [_drop_covered_spans(spans) for spans in spans_by_row]
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]
        return to_struct_array(
            spans=pa.array(spans_by_row, pa.list_(_SPAN_TYPE)),
            masked_text=pa.array(masked, pa.string()),
        )


def fit_personal_data_model(docs: DataFrame) -> PersonalDataModel:
    """Fit labeler reliabilities and span classifiers on all candidates in the corpus.

    Spark counts the combinations of kind, votes and features. There are at most 210,000 of them
    regardless of corpus size, and only those counts are collected to the driver.
    """
    votes_udf = batch_udf(
        docs.sparkSession,
        _extract_candidate_votes,
        f"array<struct<{_CANDIDATE_VOTES_FIELDS}>>",
    )
    votes_df = docs.select(F.inline_outer(votes_udf(sanitized_text()))).filter(
        "kind IS NOT NULL"
    )
    by_kind = defaultdict(list)
    for kind, *values in sorted(
        votes_df.groupBy("kind", "votes", "features").count().collect()
    ):
        by_kind[kind].append(values)
    return PersonalDataModel(
        {
            kind: SpanClassifier.fit(*map(np.array, zip(*rows)))
            for kind, rows in by_kind.items()
        }
    )


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add the PII ``spans`` of each full text, and ``masked_text`` with ``[KIND]`` placeholders.

    Each span has ``kind``, ``start`` and exclusive ``end`` in code points, ``is_certain`` and
    ``chance``. Spans are sorted by start and then kind. High-confidence spans are always kept, and
    classified spans are kept unless another span covers them. Overlapping spans are masked as one.

    Null and empty texts have no spans and are unchanged. Rows are processed independently, so
    duplicates and null ids are preserved. Existing columns with the output names are replaced.
    """
    schema = f"spans array<struct<{_SPAN_FIELDS}>>, masked_text string"
    scanned = with_struct_fields(
        docs, batch_udf(docs.sparkSession, model.scan, schema)(sanitized_text())
    )
    return scanned.withColumn("masked_text", F.coalesce("masked_text", "text"))


def _extract_candidate_votes(texts: pa.Array) -> pa.ListArray:
    votes_by_row = [[] for _ in range(len(texts))]
    for candidate in find_candidates(texts):
        votes_by_row[candidate.row].append(
            (candidate.kind, candidate.votes, candidate.features)
        )
    return pa.array(votes_by_row, pa.list_(_CANDIDATE_VOTES_TYPE))


def _drop_covered_spans(spans: list[tuple]) -> list[tuple]:
    def outermost_first(span: tuple) -> tuple:
        kind, start, end, is_certain, probability = span
        return start, -end, not is_certain, -probability, _KIND_ORDER[kind]

    selected_spans, max_end = [], 0
    for span in sorted(spans, key=outermost_first):
        _, _, end, is_certain, _ = span
        if is_certain or end > max_end:
            selected_spans.append(span)
            max_end = max(max_end, end)
    return sorted(
        selected_spans, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2])
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
