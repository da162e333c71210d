"""Find personal data, and the terms that give it away, in texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import let, row_key, stored

KINDS = ("email", "ip", "card", "phone")

# Possessive runs and the looks behind keep long runs of one class linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of the kind holds; texts without it are skipped.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
WORD = r"\p{L}{3,}"

SPANS = "array<struct<start: int, end: int, value: string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right, with their code points: start, end, value."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["out"])
                        .otherwise(F.concat(done["out"], F.array(span))).cast(SPANS).alias("out"))

    return F.aggregate(parts, start, add, lambda done: done["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check that card numbers carry."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match is what its kind needs."""
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda d: (F.char_length(d) <= 19) & _luhn(d))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans_of(kind: str, text: Column) -> Column:
    """The valid matches of one kind, ready to sort among those of others."""
    spans = F.transform(
        F.filter(find_spans(text, PATTERNS[kind]), lambda s: valid(kind, s["value"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                           s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))
    if not NEEDED[kind]:
        return spans
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string, value: string>>")
    return F.when(text.contains(NEEDED[kind]), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """Personal data by pattern, ordered by start and then kind."""
    return F.array_sort(F.concat(*[_spans_of(kind, text) for kind in KINDS]))


def _near_words(text: Column, span: Column, reach: int) -> Column:
    """Whole words within ``reach`` code points of a span, with their places."""
    first = F.greatest(span["start"] - reach, F.lit(0))
    # A blank at each true end of the text makes it a border; where the reach cuts the text there is none.
    before = find_spans(F.concat(F.when(first == 0, " ").otherwise(""), F.substring(
        text, first + 1, span["start"] - first)), r"(?<=\P{L})" + WORD)
    after = find_spans(F.concat(F.substring(text, span["end"] + 1, F.lit(reach)), F.when(
        span["end"] + reach >= F.char_length(text), " ").otherwise("")), WORD + r"(?=\P{L})")
    moved = lambda words, by: F.transform(words, lambda w: F.struct(
        (w["start"] + by).alias("start"), (w["end"] + by).alias("end"), F.lower(w["value"]).alias("term")))
    return F.concat(moved(before, F.when(first == 0, -1).otherwise(first)), moved(after, span["end"]))


def sanitize(docs: DataFrame, reach: int = 40, disclosure: float = 0.9,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the spans of each document to remove or generalise.

    Patterns find emails, IPv4 addresses, card and phone numbers.  Corpus
    counts then tell which words give such an entity away.  For an entity e in
    n_e of N distinct texts and a word t in n_t, of which n_et have it within
    ``reach`` characters of e, the pointwise mutual information is
    log(n_et N / (n_e n_t)), and knowing e is worth log(N / n_e).  A word that
    gives away ``disclosure`` of that is a span of kind ``term`` wherever it
    stands near e.

    Most entities are in a text or two, so the share n_et / n_t is smoothed by
    one more text with the word.  That one counts as far as the word's other
    texts have it near any entity of the same kind.  So a word that is nowhere else gives
    away its neighbour once there are about a thousand texts to single out
    one from, and a common word never does.

    Returns the id and ``spans`` (kind, start, end; code points, end
    exclusive) by start.  Null and empty texts have none.  Equal texts count
    once as evidence; every row gets its spans, also with a null or repeated id.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    found = stored(rows.select("_id", *row_key("_text"), let(base_spans(F.col("_text")), lambda spans: F.transform(
        spans, lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.xxhash64(s["kind"], F.lower(s["value"])).alias("entity"),
            _near_words(F.col("_text"), s, reach).alias("near")))).alias("spans")), "personal-spans")

    with_data = found.where(F.size("spans") > 0).dropDuplicates(["_key", "_key2"])
    mentions = with_data.select("_key", "_key2", F.inline("spans"))
    near = mentions.select("_key", "_key2", "rank", "entity", F.inline("near")).select(
        "_key", "_key2", "rank", "entity", F.col("start").alias("term_start"), F.col("end").alias("term_end"), "term")
    together = (near.select("_key", "_key2", "rank", "entity", "term").distinct()
                .groupBy("rank", "entity", "term").agg(F.count("*").alias("n_et")))
    of_kind = (near.select("_key", "_key2", "rank", "term").distinct()
               .groupBy("rank", "term").agg(F.count("*").alias("n_kt")))
    entities = mentions.select("_key", "_key2", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_e"))

    texts = rows.select(*row_key("_text"), F.array_distinct(F.regexp_extract_all(
        F.lower("_text"), F.lit(WORD), F.lit(0))).alias("terms")).dropDuplicates(["_key", "_key2"])
    terms = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_t"))
    total = found.select("_key", "_key2").distinct().count()
    known = F.log(F.greatest(total / F.col("n_e"), F.lit(1.0001)))
    elsewhere = (F.col("n_kt") - F.col("n_et")) / (F.col("n_t") - F.col("n_et") + 1)
    share = (F.col("n_et") + elsewhere) / (F.col("n_t") + 1)
    told = F.log(share * total / F.col("n_e"))
    telling = (together.join(of_kind.join(terms, "term"), ["rank", "term"]).join(entities, "entity")
               .where(told >= disclosure * known).select("entity", "term"))
    added = near.join(telling, ["entity", "term"]).groupBy("_key", "_key2").agg(
        F.collect_set(F.struct("term_start", "term_end")).alias("added"))

    base = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    free = lambda a: ~F.exists("spans", lambda s: (s["start"] < a["term_end"]) & (a["term_start"] < s["end"]))
    extra = F.transform(F.filter("added", free), lambda a: F.struct(
        a["term_start"].alias("start"), F.lit(len(KINDS)).alias("rank"), a["term_end"].alias("end"),
        F.lit("term").alias("kind")))
    spans = F.when(F.col("added").isNull(), base).otherwise(F.array_sort(F.concat(base, extra)))
    return found.join(added, ["_key", "_key2"], "left").select(
        F.col("_id").alias(id_col), F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """A text with each span generalised to its kind, like ``[email]``; terms are removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["out"], gap, label).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    return F.aggregate(spans, start, add, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
