"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import stored
from lexigraph.llm.words import NOT_WHITE, mix, per_text, shingles, slices, split_words
from lexigraph.session import ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("chars_per_word", "symbols_per_word", "dup_lines_per_word", "repeat_share")

_NOT_NEWLINE = np.arange(256) != 10
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks keys that occur twice or more in their text."""
    own = mix(keys ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    ranked = np.sort(own)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(twice):
        return np.zeros(len(own), bool)
    return twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own


def count_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text that the rules use."""
    words = split_words(data, offsets, NOT_WHITE)
    begins = NOT_WHITE[data] & ((data & 0xC0) != 0x80)

    lines = split_words(data, offsets, _NOT_NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_text, line_key = lines.texts()[filled], lines.keys[filled]
    order = np.lexsort((line_key, line_text))
    again = (np.diff(line_key[order]) == 0) & (np.diff(line_text[order]) == 0)
    dup_lines = np.bincount(line_text[order][1:][again], minlength=len(offsets) - 1)

    runs, bounds = shingles(words, 3)
    counts = words.counts
    full = np.repeat(counts >= 3, np.diff(bounds))
    texts = np.repeat(np.arange(len(counts)), np.diff(bounds))
    place = np.arange(len(runs)) + np.repeat(words.bounds[:-1] - bounds[:-1], np.diff(bounds))
    start = place[full][_repeats(runs[full], texts[full])]
    covered = np.zeros(len(words.keys) + 2, bool)
    for step in range(3):
        covered[start + step] = True
    return {"n_words": counts, "word_chars": per_text(begins, offsets),
            "n_symbols": per_text(_SYMBOL[data], offsets), "n_dup_lines": dup_lines,
            "n_repeat_words": per_text(covered[:len(words.keys)], words.bounds)}


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """A row of counts for each document: id, lang, source and ``COUNTS``."""
    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                         F.col(source_col).alias("source"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                counts = count_texts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in range(3)]
                    + [pa.array(counts[c], pa.int64()) for c in COUNTS], ["id", "lang", "source", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    names = ", ".join(f"{c} long" for c in COUNTS)
    return chosen.mapInArrow(run, f"id {kind}, lang string, source string, {names}")


#: In a bell curve the 90th percentile is this many times as far from the median as the upper quartile.
TAIL = 1.9


def limits(rows: DataFrame, spread: float, prior_rows: int, most_times: float = 5.0) -> DataFrame:
    """Upper limits of ``RATIOS`` per language and source, from quantile sketches.

    A limit is the median plus ``spread`` times the distance to the 90th
    percentile, so it follows the bulk of a group and spares groups without
    outliers.  The upper quartile tells that distance, as junk may fill the
    last tenth.  No group's own limit exceeds ``most_times`` that of its
    language, whose sketch merges those of its sources, also where most of its
    texts are junk.  The two are blended as if ``prior_rows`` texts spoke for the
    language's limit (their weighted geometric mean), so a group that grows
    moves from one to the other without a jump.
    """
    small = {"chars_per_word": 1.0, "symbols_per_word": 0.05, "dup_lines_per_word": 0.01, "repeat_share": 0.05}
    sketches = stored(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(r, F.lit(400)).alias(r) for r in RATIOS]), "rule-sketches")
    by_lang = sketches.groupBy(F.col("lang").alias("all_lang")).agg(
        *[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS])

    def limit(name: str):
        def of(sketch: str):
            middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
            return middle + spread * F.greatest(TAIL * (upper - middle), F.lit(small[name]))

        whole = of(f"all_{name}")
        own = F.col("n") / (F.col("n") + prior_rows)
        return (F.pow(F.least(of(name), most_times * whole), own) * F.pow(whole, 1 - own)).alias(f"most_{name}")

    return sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("all_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[limit(r) for r in RATIOS])


def apply_rules(docs: DataFrame, least_words: int = 50, most_repeats: float = 0.5,
                spread: float = 5.0, prior_rows: int = 50, id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """Judge documents by fixed base rules and by limits fitted to their peers.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeats`` of them in three-word runs that the text repeats.  Others
    are ``kept`` unless a ratio (characters, symbols or repeated lines per
    word, share of repeated words) lies above the limit of the document's
    language and source, which :func:`limits` fits on all documents that pass
    the base rules.

    Returns the id, ``COUNTS``, ``base_failed`` and ``kept``.  Null and empty
    texts have no words and fail; a null language or source is a group like
    any other; repeated rows are judged alike.
    """
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    rows = stored(measure(docs, id_col, text_col, lang_col, source_col), "rule-counts").withColumns({
        "base_failed": (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > 100 * most_repeats * F.col("n_words")),
        "chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words, "repeat_share": F.col("n_repeat_words") / words})
    fitted = limits(rows.where(~F.col("base_failed")), spread, prior_rows)
    judged = rows.join(fitted, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for ratio in RATIOS:
        within = within & (F.col(ratio) <= F.col(f"most_{ratio}"))
    return judged.select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
