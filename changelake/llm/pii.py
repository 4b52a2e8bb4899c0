"""Detection and redaction of personally identifiable information (PII).

Generators produce overlapping candidate spans with high recall. Those that pass strict format validation
are always accepted. Boosted trees score the rest on format and context, with a calibrated threshold per kind.
The trees are compiled to SQL, so detection is a single projection of built-in functions with no shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from changelake.functions.evaluation import with_value
from changelake.llm.boosting import BoostedTrees
from changelake.llm.pii_candidates import PII_KINDS, extract_candidates, prefix_scan

# Prepended to each UTF-32 slice so the decoder does not mistake its first character for a byte order mark.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class PiiDetector:
    """A classifier for candidate spans, with a probability threshold for each PII kind."""

    model: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.99, sample_size: int = 50_000
    ) -> PiiDetector:
        """Train on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

        At most ``sample_size`` candidates are collected to the driver. Those from a quarter of the texts
        are held out to calibrate the probabilities and choose thresholds that meet ``precision``.
        """
        candidates = examples.select(
            "spans",
            xxhash64("text").alias("text_hash"),
            inline_outer(extract_candidates(_text_or_empty())),
        )
        label = expr(
            "coalesce(exists(spans, s -> s.kind = kind and s.start = start and s.end = end), false)"
        )
        uncertain_candidates = candidates.where("not is_certain").orderBy(
            "text_hash", "start", "features"
        )
        sample = (
            uncertain_candidates.select("text_hash", "kind", "features", label)
            .limit(sample_size)
            .collect()
        )
        if not sample:
            raise ValueError("The examples have no candidate spans to learn from")
        hashes, kinds, features, labels = map(np.array, zip(*sample, strict=True))

        held_out = hashes % 4 == 0
        model = BoostedTrees.fit(features[~held_out], labels[~held_out])
        model = model.calibrated(features[held_out], labels[held_out])
        probabilities = model.probabilities(features)
        masks_by_kind = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
        thresholds = {
            kind: _threshold_for_precision(probabilities[mask], labels[mask], precision)
            for kind, mask in masks_by_kind.items()
        }
        return cls(model, thresholds)

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the PII found in ``text``, ordered by position.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``is_certain`` and a
        ``probability``. Uncertain spans nested in another span are dropped. A null or empty text has
        no spans. Detection depends only on the ``text`` column.
        """
        thresholds = ", ".join(
            f"'{kind}', {threshold!r}D" for kind, threshold in self.thresholds.items()
        )
        score_expr = f"""c -> named_struct(
            'kind', c.kind, 'start', c.start, 'end', c.end, 'is_certain', c.is_certain,
            'probability', if(c.is_certain, 1D, {self.model.sql("c.features")}))"""
        scored = call_function(
            "transform", extract_candidates(_text_or_empty()), expr(score_expr)
        )
        selected = F.filter(
            scored,
            lambda span: span.probability >= expr(f"map({thresholds})")[span.kind],
        )
        return docs.withColumn(
            "spans", with_value(_sort_outermost_first(selected), _drop_nested_spans)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`detect` and replace each span in ``text`` with a placeholder such as ``[EMAIL]``.

        Overlapping spans are merged under the first span's placeholder. A null text stays null.
        """
        # UTF-32 allows constant-time access by offset, whereas slicing a string scans it from the start.
        redacted = with_value(
            encode(_text_or_empty(), "UTF-32"),
            lambda utf32_text: _redact_spans(utf32_text, col("spans")),
        )
        return self.detect(docs).withColumn(
            "text", when(size("spans") > 0, redacted).otherwise(col("text"))
        )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision``, or 1.0 if none does."""
    thresholds = np.unique(np.append(probabilities[probabilities > 0.5], 0.5)).tolist()
    return next(
        (
            threshold
            for threshold in thresholds
            if (labels - precision)[probabilities >= threshold].sum() >= 0
        ),
        1.0,
    )


def _sort_outermost_first(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = struct(
            span.start.alias("start"),
            (-span.end).alias("end"),
            (~span.is_certain).alias("is_guess"),
        )
        return struct(
            sort_key.alias("order"),
            (-span.probability).alias("doubt"),
            span.alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each sorted span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span.is_certain | (span.end > max_ends[i])
        )

    return with_value(_running_max_end(spans), filter_spans)


def _redact_spans(utf32_text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        encoded_slice = substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")

    def build_redacted_text(max_ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32_text), 2))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    return with_value(_running_max_end(spans), build_redacted_text)
