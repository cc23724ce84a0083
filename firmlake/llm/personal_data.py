"""Personal data (PII) detection by weak supervision, using only DataFrame operations.

Regex patterns generate candidate spans. Format, gazetteer and context labelers vote on each, and a label model
fitted on all candidates in the corpus combines the votes. Texts are scanned once and never shuffled: later stages
use only the candidates and a few characters of preceding context.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.personal_data_rules import (
    PATTERNS,
    PROPOSED_PATTERNS,
    is_base_match,
    candidate_features,
    labeler_votes,
)
from firmlake.llm.weak_supervision import LabelModel, fit_label_model
from firmlake.sources.scratch import materialize

CONTEXT_CHARS = 48


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, model: LabelModel | None = None
) -> DataFrame:
    """Return ``doc_id, spans``, with ``kind, start, end, base, probability`` structs ordered by kind and start.

    Offsets are zero-based code point positions, and ends are exclusive. Valid email addresses, IP addresses, card
    numbers and international phone numbers are ``base`` spans and are always included. Other kinds are included if
    they overlap no base span and their probability exceeds ``threshold``. By default, ``model`` is fitted on ``docs``.

    A null or empty text has no spans. Each row is scanned separately, even if its id is null or duplicated, and
    empty input returns no rows.
    """
    scanned = materialize(
        _scan_patterns(docs).withColumn("row", F.monotonically_increasing_id())
    )
    candidates = materialize(_apply_labelers(scanned))
    scored = candidates.withColumn(
        "probability", (model or fit_label_model(candidates)).probability()
    )
    accepted = scored.filter(
        F.col("base") | (F.col("proposed") & (F.col("probability") > threshold))
    )

    doc_window = Window.partitionBy("row")
    prev_base_end = F.max(F.when(F.col("base"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_base = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    filtered = accepted.withColumn("overlaps", overlaps_base).filter(
        F.col("base") | ~F.col("overlaps")
    )

    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(PATTERNS)), F.col("kind")), span)
        )
    )
    spans = filtered.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _scan_patterns(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, matches``: each pattern's leftmost non-overlapping matches, with the gap length before each.

    Most texts lack the digit or symbol that a pattern requires, so a cheap prefilter skips the much slower regex.
    """
    text = F.col("text")
    prefilters = {
        "email": text.contains("@"),
        "spelled_email": text.contains("at]") | text.contains("at)"),
        "person": text.isNotNull(),
    }
    flagged = docs.select("doc_id", "text", text.rlike("[0-9]").alias("has_digit"))
    match_columns = {
        kind: F.when(
            prefilters.get(kind, F.col("has_digit")),
            F.regexp_extract_all(text, F.lit(pattern), 0),
        )
        for kind, pattern in PATTERNS.items()
    }

    def with_gaps(kind: str) -> Column:
        def build_match_struct(match_text: Column, gap: Column) -> Column:
            left_context = F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")
            return F.struct(
                F.lit(kind).alias("kind"),
                match_text.alias("found"),
                F.length(gap).alias("gap"),
                left_context,
            )

        gaps = F.slice(F.split(text, PATTERNS[kind]), 1, F.size(kind))
        return F.when(F.size(kind) > 0, F.zip_with(kind, gaps, build_match_struct))

    matches = F.flatten(F.array_compact(F.array(*map(with_gaps, PATTERNS))))
    return flagged.withColumns(match_columns).select("doc_id", matches.alias("matches"))


def _apply_labelers(scanned: DataFrame) -> DataFrame:
    """Run the labelers and return ``row, kind, start, end, base, proposed, votes, traits`` for every match."""
    matches = scanned.select("row", F.posexplode("matches")).select(
        "row", "pos", "col.*"
    )
    end_offset = F.sum(F.col("gap") + F.length("found")).over(
        Window.partitionBy("row", "kind").orderBy("pos")
    )
    return matches.withColumn("end", end_offset).select(
        "row",
        "kind",
        (F.col("end") - F.length("found")).alias("start"),
        "end",
        is_base_match().alias("base"),
        F.col("kind").isin(*PROPOSED_PATTERNS).alias("proposed"),
        labeler_votes().alias("votes"),
        candidate_features().alias("traits"),
    )
