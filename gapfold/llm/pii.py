"""PII detection and redaction using weak supervision. Text is processed with built-in Spark SQL functions only.

Fitting extracts candidate spans from all texts, applies the labelers in :mod:`gapfold.llm.pii_kinds`, and counts
each combination of votes and features. From those counts, :mod:`gapfold.llm.label_model` estimates each labeler's
reliability and trains one span classifier per PII kind. Inference is a single projection, without a shuffle.
To fit and apply a model on the same corpus, materialize its :class:`Candidates` so that the regexes run only once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfold.functions import sql
from gapfold.llm.frames import stored, unwrap_rows, wrap_rows
from gapfold.llm.label_model import LabelerReliabilities, train_classifier
from gapfold.llm.pii_kinds import FEATURES, KINDS, PiiKind, Labelers

# Size of the labelers' context window on each side of a span, truncated at the adjacent candidate of the same kind.
CONTEXT_CHARACTERS = 40

_IS_POSITIVE_LABELER = np.array(
    [not name.endswith("_objects") for name in Labelers._fields]
)


def _let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL let bindings. Each value is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _prefix_scan(array_expr: str, merge_expr: str) -> str:
    """Build an inclusive prefix scan from 0 over a non-empty integer array; ``merge_expr`` is SQL over ``a`` and ``b``.

    Spark has no built-in array scan. Aggregating blocks first avoids quadratic time on texts with many spans.
    """

    def fold(items: str, initial: str) -> str:
        return f"aggregate({items}, {initial}, (a, b) -> {merge_expr})"

    block_scan = f"transform(block, (item, place) -> {fold('slice(block, 1, place + 1)', 'carried')})"
    return _let(
        f"flatten(transform(blocks, (block, n) -> {_let(block_scan, carried=fold('slice(totals, 1, n)', '0'))}))",
        items=array_expr,
        width="int(cbrt(size(items))) + 1",
        blocks="transform(sequence(1, size(items), width), head -> slice(items, head, width))",
        totals=f"transform(blocks, block -> {fold('block', '0')})",
    )


def _map_candidates(kind: PiiKind, result_expr: str) -> str:
    """Build SQL that maps each candidate in ``content`` to ``result_expr``, which may use ``span``, ``stop`` and ``signals``."""
    pattern = sql.literal(kind.pattern)
    candidate_expr = _let(
        result_expr,
        stop="stops[i]",
        preceding=f"right(gaps[i], {CONTEXT_CHARACTERS})",
        following=f"left(gaps[i + 1], {CONTEXT_CHARACTERS})",
        signals=sql.array([*kind.labelers, *FEATURES]),
    )
    mapped_matches = _let(
        f"transform(matches, (span, i) -> {candidate_expr})",
        gaps=f"split(content, {pattern})",
        stops=_prefix_scan(
            "transform(matches, (span, i) -> length(gaps[i]) + length(span))", "a + b"
        ),
    )
    return _let(
        f"IF(size(matches) = 0, array(), {mapped_matches})",
        matches=f"regexp_extract_all(content, {pattern}, 0)",
    )


def _map_all_candidates(
    kinds: Sequence[PiiKind], build_expr: Callable[[PiiKind], str]
) -> str:
    """Concatenate the :func:`_map_candidates` arrays of all kinds. Each distinct ``hint`` prefilter is evaluated once."""
    exprs_by_hint: dict[str, list[str]] = {}
    for kind in kinds:
        exprs_by_hint.setdefault(kind.hint, []).append(
            _map_candidates(kind, build_expr(kind))
        )
    groups = [
        f"IF(content RLIKE {sql.literal(hint)}, {' || '.join(exprs)}, array())"
        for hint, exprs in exprs_by_hint.items()
    ]
    return " || ".join(groups)


def _with_running_max_end(spans: str, if_empty: str, body: str) -> str:
    """Evaluate ``body`` with non-empty ``spans`` bound to ``ordered``; ``reach[i]`` is the maximum end of the first ``i`` spans."""
    running_max_end = f"array(0) || {_prefix_scan('ordered.end', 'greatest(a, b)')}"
    return _let(
        f"IF(size(ordered) = 0, {if_empty}, {_let(body, reach=running_max_end)})",
        ordered=spans,
    )


def _candidate_struct(kind: PiiKind) -> str:
    """Build the struct of a candidate's model-independent fields. ``ruling`` is null unless its kind has a rule."""
    rule_result = f"coalesce({kind.rule}, false)" if kind.rule else "boolean(NULL)"
    offsets = {"start": "stop - length(span)", "end": "stop"}
    return sql.struct(
        **offsets, kind=sql.literal(kind.name), ruling=rule_result, signals="signals"
    )


@dataclass(frozen=True)
class Candidates:
    """Candidate spans for the given ``kinds``. ``table`` holds each document as a ``row`` struct with its ``candidates``."""

    table: DataFrame
    kinds: Sequence[PiiKind]

    @classmethod
    def of(
        cls, docs: DataFrame | Candidates, kinds: Sequence[PiiKind] = KINDS
    ) -> Candidates:
        """Extract candidates from each full ``text``, unless already extracted. A null or empty text has no candidates."""
        if isinstance(docs, Candidates):
            return docs
        wrapped = wrap_rows(docs, content=F.coalesce("text", F.lit("")))
        return cls(
            wrapped.selectExpr(
                "row", f"{_map_all_candidates(kinds, _candidate_struct)} AS candidates"
            ),
            kinds,
        )

    def stored(self, with_text: bool = True) -> Candidates:
        """Materialize the candidates to shared storage. The documents' ``text`` is only required for redaction."""
        row = F.col("row") if with_text else F.col("row").dropFields("text")
        return Candidates(stored(self.table.withColumn("row", row)), self.kinds)


@dataclass(frozen=True)
class SpanModel:
    """A fitted PII model: labeler ``reliabilities`` and classifier ``weights`` (bias first) for each kind."""

    kinds: Sequence[PiiKind]
    reliabilities: Mapping[str, LabelerReliabilities]
    weights: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame | Candidates, kinds: Sequence[PiiKind] = KINDS
    ) -> SpanModel:
        """Fit the model on all candidates in each full ``text``; no labeled data is required.

        At most 4,096 counts per kind are collected to the driver, one per combination of its twelve signals. A kind with
        no candidates (e.g. on an empty input) falls back to requiring two more positive than negative votes per span.
        """
        candidates = Candidates.of(docs, kinds)
        exploded = candidates.table.selectExpr("inline_outer(candidates)")
        signal_counts = sorted(
            row
            for row in exploded.groupBy("kind", "signals").count().collect()
            if row.kind
        )
        reliabilities, weights = {}, {}
        for kind in candidates.kinds:
            kind_rows = [row for row in signal_counts if row.kind == kind.name]
            signals = np.array([row.signals for row in kind_rows], float).reshape(
                -1, len(_IS_POSITIVE_LABELER) + len(FEATURES)
            )
            votes = signals[:, : len(_IS_POSITIVE_LABELER)]
            counts = np.array([row["count"] for row in kind_rows], float)
            reliabilities[kind.name] = label_model = LabelerReliabilities.estimate(
                votes, counts, _IS_POSITIVE_LABELER
            )
            weights[kind.name] = train_classifier(
                signals, counts, label_model.posteriors(votes), _IS_POSITIVE_LABELER
            )
        return cls(candidates.kinds, reliabilities, weights)

    def _log_odds(self, kind: str) -> str:
        bias, *weights = map(sql.literal, map(float, self.weights[kind]))
        terms = [
            f"IF(candidate.signals[{index}], {weight}, 0)"
            for index, weight in enumerate(weights)
        ]
        return " + ".join([bias, *terms])

    def _accepted(self) -> str:
        """Build SQL that returns the span struct of a ``candidate``, or null if it is rejected."""
        cases = " ".join(
            f"WHEN {sql.literal(kind)} THEN {self._log_odds(kind)}"
            for kind in self.weights
        )
        passthrough_fields = {
            name: f"candidate.{name}" for name in ("start", "end", "kind")
        }
        span = sql.struct(
            **passthrough_fields,
            checked="isnotnull(candidate.ruling)",
            probability="belief",
        )
        probability = f"1 / (1 + exp(-(CASE candidate.kind {cases} END)))"
        return _let(
            f"IF(coalesce(candidate.ruling, belief > 0.5), {span}, NULL)",
            belief=probability,
        )

    def _spans(self) -> str:
        comparator = """(x, y) -> CASE WHEN x.start != y.start THEN x.start - y.start
                                        WHEN x.end != y.end THEN y.end - x.end
                                        ELSE int(y.checked) - int(x.checked) END"""
        accepted = f"filter(transform(candidates, candidate -> {self._accepted()}), found -> found IS NOT NULL)"
        without_nested = (
            "filter(ordered, (found, i) -> found.checked OR found.end > reach[i])"
        )
        return _with_running_max_end(
            f"array_sort({accepted}, {comparator})", "ordered", without_nested
        )

    def find(self, docs: DataFrame | Candidates) -> DataFrame:
        """Add a ``spans`` column to ``docs`` with the PII detected in each full ``text``, ordered by start.

        A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, the classifier's ``probability`` and
        ``checked``, which is true if a rule validated it. Checked spans are always kept, even when they overlap. Other
        spans require a probability above 0.5 and are dropped if they are contained in another span.

        A null or empty text has no spans. Rows are processed independently, so duplicate rows, null ids and empty inputs
        need no special handling. Other columns are preserved unless the output column overwrites them.
        """
        return unwrap_rows(
            Candidates.of(docs, self.kinds).table, spans=F.expr(self._spans())
        )

    def redact(self, docs: DataFrame | Candidates) -> DataFrame:
        """Replace each span detected by :meth:`find` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. A null text stays null; nothing else changes.
        """
        preceding_text = (
            "array_join(slice(characters, reach[i] + 1, found.start - reach[i]), '')"
        )
        placeholder = "'[' || upper(found.kind) || ']'"
        parts = f"transform(ordered, (found, i) -> IF(found.start < reach[i], '', {preceding_text} || {placeholder}))"
        rebuilt_text = (
            f"array_join({parts}, '') || substring(row.text, element_at(reach, -1) + 1)"
        )
        redacted = _with_running_max_end(
            self._spans(),
            "row.text",
            _let(rebuilt_text, characters="split(row.text, '')"),
        )
        return unwrap_rows(Candidates.of(docs, self.kinds).table, text=F.expr(redacted))
