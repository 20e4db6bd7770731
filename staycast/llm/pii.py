"""PII detection and redaction by weak supervision, using only DataFrame operations.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A single pass counts
the vote patterns across the corpus. From those counts, expectation-maximisation estimates each labeler's reliability,
and a logistic span classifier is trained on the resulting soft labels. Inference is a column expression, so texts are
never shuffled or serialised to Python.

Valid e-mail and IP addresses, card numbers and international phone numbers are base spans and are always reported.
The classifier decides on all other kinds.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from staycast.functions.constants import constant_array
from staycast.io.small_tables import collect_at_most
from staycast.llm.documents import (
    nest_columns,
    evaluate_once,
    text_or_empty,
    unnest_columns,
)
from staycast.llm.pii_rules import KINDS, LABELERS, TRAITS, Candidate, PiiKind
from staycast.llm.weak_labels import estimate_reliabilities, fit_logistic

CONTEXT_CHARS = 40

# One labeler has three possible votes; every other labeler and trait is binary.
_MAX_PATTERNS = len(KINDS) * 3 * 2 ** (len(LABELERS) - 1 + len(TRAITS))
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with a bias per PII kind and a weight per vote or trait, plus the labeler reliabilities."""

    reliabilities: dict[str, float]
    kind_biases: list[float]
    weights: list[float]

    @classmethod
    def fit(cls, documents: DataFrame) -> "SpanClassifier":
        """Fit on all candidate spans in the corpus. If there are none, the classifier reports only base spans."""
        candidates = documents.select(inline_outer(_find_candidates(text_or_empty())))
        patterns = collect_at_most(
            candidates.groupBy("kind", "evidence").count(),
            _MAX_PATTERNS + 1,
            "vote patterns",
        )
        rows = sorted(
            (row.kind, *row.evidence, row["count"])
            for row in patterns
            if row.kind is not None
        )
        table = np.array(rows, np.int64).reshape(-1, len(LABELERS) + len(TRAITS) + 2)
        kinds = table[:, 0]
        evidence = table[:, 1:-1]
        counts = table[:, -1]
        reliabilities, targets = estimate_reliabilities(
            evidence[:, : len(LABELERS)], counts
        )
        # Log-scale the counts so that one very common pattern does not dominate the fit.
        weights = fit_logistic(
            np.hstack([np.eye(len(KINDS))[kinds], evidence]),
            targets,
            np.log2(1 + counts),
        ).tolist()
        reliability_by_labeler = dict(
            zip(LABELERS, reliabilities.tolist(), strict=True)
        )
        return cls(reliability_by_labeler, weights[: len(KINDS)], weights[len(KINDS) :])

    def spans(self, text: Column | str) -> Column:
        """Return PII spans as (``kind``, ``start``, ``end``, ``base``), sorted by start and then in ``KINDS`` order.

        Offsets are in code points and the end is exclusive. Base spans may overlap; any other span that is fully
        contained in an earlier span is dropped. A null text has no spans.
        """
        n_base = sum(kind.base for kind in KINDS)

        def is_pii(candidate: Column) -> Column:
            terms = zip_with(
                candidate["evidence"],
                constant_array(self.weights, "double"),
                lambda x, w: x * w,
            )
            bias = constant_array(self.kind_biases, "double")[candidate["kind"]]
            logit = aggregate(terms, bias, lambda acc, term: acc + term)
            is_valid = candidate["evidence"][list(LABELERS).index("regex_format")] == 1
            return when(candidate["kind"] < n_base, is_valid).otherwise(logit > 0)

        def drop_contained_spans(candidates: Column) -> Column:
            def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
                return (span["kind"] < n_base) | (
                    span["end"] > coalesce(get(max_ends, i - 1), lit(0))
                )

            return evaluate_once(
                _prefix_scan(candidates["end"], greatest),
                lambda max_ends: F.filter(candidates, partial(should_keep, max_ends)),
            )

        def format_span(span: Column) -> Column:
            name = constant_array((kind.name for kind in KINDS), "string")[span["kind"]]
            return _named_struct(
                kind=name,
                start=span["start"],
                end=span["end"],
                base=span["kind"] < n_base,
            )

        accepted = sort_array(F.filter(_find_candidates(text_or_empty(text)), is_pii))
        return transform(evaluate_once(accepted, drop_contained_spans), format_span)


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add a ``spans`` column; see :meth:`SpanClassifier.spans`. By default, fit the classifier on ``documents``.

    All rows and columns are preserved, including duplicates and rows without an id; an existing ``spans`` column is
    replaced. Null and empty texts have no spans, and empty input returns an empty DataFrame.
    """
    classifier = classifier or SpanClassifier.fit(documents)
    return unnest_columns(
        nest_columns(documents), {"spans": classifier.spans("row.text")}
    )


def redact_personal_data(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Nulls stay null."""
    classifier = classifier or SpanClassifier.fit(documents)
    return documents.withColumn(
        "text", evaluate_once(classifier.spans("text"), partial(redacted, col("text")))
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace ``spans``, which must be sorted by start, with kind placeholders. Overlapping spans share one."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_MARK), substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    # UTF-32 is fixed-width, so code points can be indexed without rescanning the text for every span.
    state = _named_struct(
        wide=encode(text, "UTF-32"), reach=_prefix_scan(spans["end"], greatest)
    )
    return when(
        size(spans) > 0,
        evaluate_once(state, lambda s: replace_spans(s["wide"], s["reach"])),
    ).otherwise(text)


def _find_candidates(text: Column) -> Column:
    """Return candidate spans as (``start``, ``kind`` index, ``end``, ``evidence``). Evidence is votes, then traits."""
    candidate_arrays = []
    for prefilter in dict.fromkeys(kind.clue for kind in KINDS):
        candidates = concat(
            *(
                _find_candidates_of_kind(kind, text)
                for kind in KINDS
                if kind.clue == prefilter
            )
        )
        candidate_arrays.append(
            when(text.rlike(prefilter), candidates).otherwise(array())
        )
    return concat(*candidate_arrays)


def _find_candidates_of_kind(kind: PiiKind, text: Column) -> Column:
    """Return one kind's candidates. Offsets come from the alternating gap and match lengths, context from the gaps."""

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def add_context(span: Column, i: Column) -> Column:
            before = F.right(gaps[i], lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], lit(CONTEXT_CHARS))
            return _named_struct(span=span, before=before, after=after, end=ends[i])

        def add_evidence(match: Column) -> Column:
            candidate = Candidate(kind, match["span"], match["before"], match["after"])
            evidence = array(
                *(rule(candidate).cast("int") for rule in (LABELERS | TRAITS).values())
            )
            start = match["end"] - length(candidate.span)
            return _named_struct(
                start=start,
                kind=lit(KINDS.index(kind)),
                end=match["end"],
                evidence=evidence,
            )

        return transform(transform(matches, add_context), add_evidence)

    def locate_candidates(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda span, i: length(gaps[i]) + length(span))
        return evaluate_once(
            _prefix_scan(lengths, lambda left, right: left + right),
            partial(build_candidates, matches, gaps),
        )

    def matches_to_candidates(matches: Column) -> Column:
        candidates = evaluate_once(
            split(text, kind.pattern), partial(locate_candidates, matches)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(kind.pattern), 0), matches_to_candidates
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        updated = transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )
        return when(stride < size(acc), updated).otherwise(acc)

    return aggregate(
        constant_array((1 << power for power in range(31)), "int"), values, scan_step
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
