"""Personal data in texts: fixed forms first, then whatever stands where those usually stand.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of their own. The
words right before them become patterns ("call me at"). Patterns and the values that follow them
are a graph: a pattern is trusted by the share of its values that are trusted, a value by its best
pattern. After a few rounds, trusted patterns show identifiers whose form says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.columns import let, stored
from civicflow.sources.dimensions import broadcast_if_small
from civicflow.sources.tables import read_table

#: Kinds in the order in which their spans are listed. Quantifiers that never give back (``++``)
#: and the checks of the character before keep the search linear in texts of any length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: The kind of what only its context shows.
CONTEXT = "context"

#: A word with a digit or an at sign, and groups of digits that follow it after single spaces.
MENTION = (r"(?<![A-Za-z0-9@._%+()/-])(?=[A-Za-z._%+()/-]*+[0-9@])[A-Za-z0-9@._%+()/-]++"
           r"(?: \(?[0-9][0-9().-]*+(?![A-Za-z@_+]))*+")
#: Mentions with fewer digits are years, versions and counts.
LEAST_DIGITS = 4
#: A pattern is the last one to three words among so many characters before a mention.
CONTEXT_CHARS, CONTEXT_WORDS = 80, 3
#: A pattern is trusted from this many trusted values and this share of them on.
LEAST_VALUES, LEAST_SHARE = 3, 0.7
ROUNDS = 3
_PART = 256


def running_sums(values: Column) -> Column:
    """For each element of an array of numbers, the sum up to and with it.

    Appending to an array copies it, so sums are made in parts of 256 elements.
    """
    def sums(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.array(start), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
        return F.slice(grown, F.lit(2), F.size(part))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x))
        starts = F.aggregate(totals, F.array(F.lit(0).cast("long")), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), sums))

    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _PART).cast("int"))
    return F.when(F.size(values) == 0, values).otherwise(
        let(F.transform(numbers, lambda i: F.slice(values, i * _PART + 1, F.lit(_PART))), joined))


def found(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, value, before): places in code points, and the
    text between it and the match before."""
    def placed(both: Column) -> Column:
        gaps, hits = both["gaps"], both["hits"]
        lengths = F.transform(hits, lambda hit, i: (F.char_length(hit) + F.char_length(F.get(gaps, i))).cast("long"))
        return let(running_sums(lengths), lambda ends: F.transform(hits, lambda hit, i: F.struct(
            (F.get(ends, i) - F.char_length(hit)).alias("start"), F.get(ends, i).alias("end"), hit.alias("value"),
            F.get(gaps, i).alias("before"))))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string>>")
    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    return F.when(F.rlike(text, F.lit(pattern)), let(both, placed)).otherwise(none)


def _digits(value: Column) -> Column:
    """``value`` without the characters that group digits."""
    return F.translate(value, "+ ().-", "")


def valid(kind: str, value: Column) -> Column:
    """Whether a match of ``kind`` is one: parts of an IP address up to 255, 13 to 19 digits with a
    right check digit, 9 to 15 digits of a phone number."""
    if kind == "ip":
        def fits(part: Column) -> Column:
            short = F.ltrim(part, F.lit("0"))
            return (F.char_length(short) < 3) | ((F.char_length(short) == 3) & (short <= "255"))
        return F.forall(F.split(value, r"\."), fits)
    if kind == "card":
        return F.char_length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """(kind, start, end) of all personal data with a form of its own, by kind, then place."""
    def of(kind: str) -> Column:
        return F.transform(F.filter(found(text, PATTERNS[kind]), lambda m: valid(kind, m["value"])),
                           lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*map(of, PATTERNS))


def _contexts(before: Column) -> Column:
    """The last word, the last two and the last three of ``before``, in lower case."""
    tail = F.regexp_extract_all(F.lower(F.right(before, F.lit(CONTEXT_CHARS))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    return let(tail, lambda words: F.transform(
        F.filter(F.array(*map(F.lit, range(1, CONTEXT_WORDS + 1))), lambda n: n <= F.size(words)),
        lambda n: F.array_join(F.slice(words, -n, n), " ")))


def mentions(text: Column) -> Column:
    """Possible identifiers as (start, end, value, known, patterns): value is a hash without
    separators, known tells whether the form alone gives it away."""
    def described(m: Column) -> Column:
        bare = F.rtrim(m["value"], F.lit("._%+(-"))
        known = [F.rlike(bare, F.lit(f"^(?:{pattern})$")) & valid(kind, bare) for kind, pattern in PATTERNS.items()]
        return F.struct(m["start"].alias("start"), (m["start"] + F.char_length(bare)).alias("end"),
                        F.xxhash64(F.lower(_digits(bare))).alias("value"), (known[0] | known[1] | known[2] | known[3]).alias("known"),
                        _contexts(m["before"]).alias("patterns"))

    counted = F.filter(found(text, MENTION), lambda m: m["value"].contains("@") | (
        F.char_length(F.regexp_replace(m["value"], "[^0-9]+", "")) >= LEAST_DIGITS))
    return F.transform(counted, described)


def trusted_patterns(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The patterns of ``edges`` (pattern, value, known) that personal data follows, with share.

    Known values have a score of 1. Each round scores a pattern by the mean of its values, then
    other values by their best trusted pattern. Every pair of pattern and value counts once,
    however often it occurs, so copies of a text add nothing.
    """
    edges = stored(edges.groupBy("pattern", "value").agg(F.max("known").alias("known")), "personal-edges")
    score = F.col("known").cast("double")
    scored = edges.withColumn("score", score)
    for left in reversed(range(rounds)):
        patterns = (scored.groupBy("pattern").agg(F.sum("score").alias("values"), F.avg("score").alias("share"))
                    .where((F.col("values") >= LEAST_VALUES) & (F.col("share") >= LEAST_SHARE)).select("pattern", "share"))
        patterns = stored(patterns, "personal-patterns")
        if left:
            values = (edges.where("not known").join(broadcast_if_small(patterns), "pattern")
                      .groupBy("value").agg(F.max("share").alias("share")))
            scored = edges.join(values, "value", "left").withColumn("score", F.greatest(score, F.coalesce("share", F.lit(0.0))))
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); spans are (kind, start, end) in
    code points, the end exclusive, by kind and place. Null and empty texts have none; equal
    rows stay apart; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    seen = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), known_spans(text).alias("spans"),
                              mentions(text).alias("mentions")), "personal-mentions")
    each = seen.select("row", F.inline("mentions")).select("row", "start", "end", "value", "known", F.explode("patterns").alias("pattern"))
    patterns = trusted_patterns(each.select("pattern", "value", "known"))
    more = (each.where("not known").join(broadcast_if_small(patterns), "pattern").groupBy("row")
            .agg(F.array_sort(F.collect_set(F.struct(F.lit(CONTEXT).alias("kind"), "start", "end"))).alias("more")))
    return seen.join(more, "row", "left").select("doc_id", F.when(F.col("more").isNull(), F.col("spans"))
                                                 .otherwise(F.concat("spans", "more")).alias("spans"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    spans = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != CONTEXT)
    return spans.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
                        count(CONTEXT).alias("n_context"))
