"""Find personal data by format, and learn where more of it stands.

E-mail addresses, IP addresses, card and phone numbers with a sound format are
found first.  They are the seeds: the two words before them are patterns that
announce such data.  Patterns and the identifiers behind them form a graph, and
scores go back and forth over it: a pattern is as sure as the identifiers it
announces, an unknown identifier as likely as the surest pattern before it.
A pattern with many unknown identifiers is sure too if hardly anything but
identifiers follows it.  Identifiers of an unknown format behind sure patterns are
reported too.

Everything is built from DataFrame functions, so it runs inside Spark's engine.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.session import stored

SPACE = r"\x20\x09-\x0D"
#: Formats in order of rank.  The quantifiers never give back what they took and
#: look-behinds start a match only where a run begins, so long runs stay cheap.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
#: What may stand between the digits of one number.  A space does not lead to an
#: IP address or a last single digit, which are numbers of their own.
_BETWEEN = (r"(?:\)?\x20[/-]\x20\(?|\)?[./-]?\(?|"
            r"\)?\x20(?![0-9]++(?:\.[0-9]++){3}|[0-9](?!\)?[\x20./-]?\(?[0-9]))\(?)")
_AT = r"(?:@|\x20?[(\[]\x20?[Aa][Tt]\x20?[)\]]\x20?)"
_SIX_DIGITS = "(?:[^0-9]*+[0-9]){6}"
#: Loose formats of what a pattern may announce: words around an @ or (at); and
#: 6 to 19 digits in groups, words with at least six digits, or with two colons.
UNKNOWN = {
    "address": rf"(?<![^{SPACE}])(?:(?!{_AT})[^{SPACE}])++{_AT}[^{SPACE}]++",
    "number": rf"(?<![^{SPACE}])(?!(?:(?!{_AT})[^{SPACE}])++{_AT}[^{SPACE}])(?:"
              rf"[^{SPACE}0-9]*+[0-9](?:{_BETWEEN}[0-9]){{5,18}}+(?!{_BETWEEN}[0-9])[^{SPACE}]*+|"
              rf"(?:[^{SPACE}0-9]*+[0-9]){{6}}[^{SPACE}]*+|[^{SPACE}0-9A-Fa-f]*+(?:[0-9A-Fa-f]*+:){{2}}[^{SPACE}]*+)",
}
#: What a value of a loose format looks like if it is of a kind.
LOOKS = {"email": _AT, "ip": "^[0-9A-Fa-f]*+(?:[.:][0-9A-Fa-f]*+){2,}+$", "card": _SIX_DIGITS, "phone": _SIX_DIGITS}
#: Rounds of scoring, the score of a sure pattern, and how many different
#: identifiers of sound format it must announce.
ROUNDS = 3
SURE = 0.8
LEAST_SEEDS = 5
#: What a pattern's score is worth for an unknown identifier behind it.
TRUST = 0.5
#: Of ten long numbers of any meaning, one passes as a card number by its check digit.
CHANCE_SEEDS = 1 / 9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_sound(kind: str, match: Column) -> Column:
    """Whether a match of a kind's format holds what it should."""
    value = match["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _of_rank(rank: int, match: Column) -> Column:
    return match["rank"] == rank


def _with(first: str | int, check: Callable[..., Column]) -> Callable[[Column], Column]:
    """``check`` with its first argument set, as a condition on one match."""
    return lambda match: check(first, match)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(items: Column) -> Column:
    """An array cut into about as many runs as each of them has items."""
    def cut(array: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(array))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), length), lambda i: F.slice(array, i, length))

    return _let(items, cut)


#: The end of a text from its last word but one on.
_LAST_WORDS = rf"(?<![^{SPACE}])[^{SPACE}]++(?:[{SPACE}]++[^{SPACE}]++)?+[{SPACE}]*+$"


def _words_before(gap: Column) -> Column:
    """The last two words of a text, in lower case with digits as 0."""
    # A short end of the text is searched first; it will do if both words begin in it.
    end = F.substring(gap, -60, 60)
    holds_both = end.rlike(rf"[{SPACE}][^{SPACE}]+[{SPACE}]+[^{SPACE}]+[{SPACE}]*$")
    last = F.regexp_extract(F.when(holds_both, end).otherwise(gap), _LAST_WORDS, 0)
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(last), "[0-9]", "0"), rf"[{SPACE}]+", " "))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs of ``start``, ``rank``, ``end``, ``value`` and ``before``.

    The text is split at the matches; places are sums of the lengths so far.  They
    are summed run by run, so that no long array is copied for each match."""
    parts = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    rank = F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS))
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,end:int,value:string,before:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        found = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), part["value"].alias("value"),
                         _words_before(part["gap"]).alias("before"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(found))).alias("found"))

    def add_run(state: Column, run: Column) -> Column:
        of_run = F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("found")), add)
        return _let(of_run, lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))

    return F.aggregate(_runs(parts), F.struct(F.lit(0).alias("at"), F.array(none).alias("found")), add_run,
                       lambda state: F.flatten(state["found"]))


def find_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``known`` (data of sound format) and ``unknown`` (what has one
    of the loose formats, without the marks around it)."""
    text = F.coalesce("text", F.lit(""))
    none = F.expr("CAST(array() AS array<struct<start:int,rank:int,end:int,value:string,before:string>>)")
    has_digit = text.rlike("[0-9]")
    tests = {"email": text.contains("@"), "phone": has_digit & text.contains("+")}
    found = [F.filter(F.when(tests.get(kind, has_digit), _matches(text, kind, pattern)).otherwise(none),
                      _with(kind, _is_sound)) for kind, pattern in FORMATS.items()]
    docs = docs.withColumn("known", F.array_sort(F.concat(*found)))
    marks = "^[^A-Za-z0-9]+"

    def bare(m: Column) -> Column:
        value = F.regexp_replace(m["value"], marks, "")
        start = m["end"] - F.length(value)
        value = F.regexp_replace(value, "[^A-Za-z0-9]+$", "")
        return F.struct(start.alias("start"), m["rank"].alias("rank"), (start + F.length(value)).alias("end"),
                        value.alias("value"), m["before"].alias("before"))

    tests = {"address": text.rlike(_AT), "number": has_digit}
    words = F.concat(*[F.when(tests[name], _matches(text, name, pattern)).otherwise(none) for name, pattern in UNKNOWN.items()])

    def overlap(k: Column, m: Column) -> Column:
        return F.coalesce((k["start"] < m["end"]) & (m["start"] < k["end"]), F.lit(False))

    # Known data are sorted by start, so most runs of them are passed over as a whole.
    runs = F.transform(_runs(F.col("known")), lambda run: F.struct(
        F.get(run, F.lit(0))["start"].alias("start"), F.array_max(F.transform(run, lambda k: k["end"])).alias("end"), run.alias("known")))
    free = _let(runs, lambda known: F.filter(F.transform(words, bare), lambda m: ~F.exists(
        known, lambda run: overlap(run, m) & F.exists(run["known"], lambda k: overlap(k, m)))))
    return docs.withColumn("unknown", free)


def _likely_kind(value: Column, kinds: Column) -> Column:
    """The first of the announced kinds that a value looks like.  One with six
    digits may be of any kind; another that looks like none has none."""
    looks = F.array(*[value.rlike(LOOKS[kind]) for kind in KINDS])
    alike = F.filter(kinds, lambda kind: F.get(looks, kind))
    return F.coalesce(F.get(alike, F.lit(0)), F.when(value.rlike(_SIX_DIGITS), kinds[0]))


def _other_words(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``before`` of ``patterns`` and ``others``, the number of different words
    behind it in the texts that cannot be identifiers."""
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), _AT, "@"), "[0-9]", "0")
    words = F.split(plain, f"[{SPACE}]+")
    start = F.lit("")
    rows = docs.select(F.inline(F.arrays_zip(F.concat(F.array(start, start), words), F.concat(F.array(start), words), words))
                       .alias("first", "second", "word"))
    before = F.trim(F.concat_ws(" ", "first", "second"))
    return (rows.where("NOT contains(word, '0') AND NOT contains(word, '@')").select(before.alias("before"), "word")
            .join(patterns.select("before"), "before").groupBy("before")
            .agg(F.count_distinct(F.regexp_replace("word", r"\P{L}+", "")).alias("others")))


def sure_patterns(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``before`` of the patterns that announce personal data, and the ranks of the
    ``kinds`` that each announces, the most frequent first.

    ``found`` has ``known`` and ``unknown`` of ``docs``.  Each identifier counts once
    per pattern, however often it is copied.  Where unknown identifiers leave a
    pattern in doubt, the seeds are held against the other words behind it.
    """
    edges = (found.select(F.explode(F.concat("known", "unknown")).alias("m")).select("m.before", "m.rank", "m.value")
             .where("before != ''").distinct())
    seeds = edges.where(F.col("rank") < len(KINDS))
    ranks = (seeds.groupBy("before", "rank").count().where(F.col("count") >= LEAST_SEEDS)
             .groupBy("before").agg(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("count"), "rank")))["rank"].alias("kinds")))
    edges = edges.join(ranks, "before").where((F.col("rank") < len(KINDS)) | _likely_kind(F.col("value"), F.col("kinds")).isNotNull())
    edges = stored(edges.select("before", "kinds", "value", (F.col("rank") < len(KINDS)).alias("is_seed")),
                   "announced-identifiers")
    score = F.when(F.col("is_seed"), 1.0).otherwise(F.coalesce("likely", F.lit(0.0)))
    is_long = F.length(_digits(F.col("value"))).between(14, 19)
    likely = edges.select("value", F.lit(0.0).alias("likely")).limit(0)
    for _ in range(ROUNDS):
        patterns = (edges.join(likely, "value", "left").groupBy("before", "kinds")
                    .agg((F.sum(score) / (F.count("*") + 1)).alias("sure"), F.count_if("is_seed").alias("seeds"),
                         (F.count_if(~F.col("is_seed") & is_long) * CHANCE_SEEDS).alias("by_chance")))
        likely = (edges.where("NOT is_seed").join(patterns, ["before", "kinds"]).groupBy("value")
                  .agg((F.max("sure") * TRUST).alias("likely")))
    patterns = stored(patterns, "scored-patterns")
    doubtful = patterns.where(F.col("sure") < SURE)
    others = F.coalesce("others", F.lit(0))
    cleared = (doubtful.join(_other_words(docs, doubtful), "before", "left")
               .where((F.col("seeds") - F.col("by_chance")) / (F.col("seeds") + others + 1) >= SURE))
    return stored(patterns.where(F.col("sure") >= SURE).select("before", "kinds")
                  .union(cleared.select("before", "kinds")), "sure-patterns")


def _listing(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(
        ":", F.element_at(kinds, m["rank"] + 1), m["start"].cast("string"), m["end"].cast("string"))), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how much data of each format it
    has, ``base_spans``, and ``spans`` with what the learned patterns add.

    Spans are listed as kind:start:end in characters (end exclusive), by start,
    then kind.  Null and empty texts have none; repeated rows are all reported.
    """
    found = stored(find_formats(docs.select("doc_id", "text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "known", "unknown"), "personal-data")
    added = (found.select("row", F.explode("unknown").alias("m")).select("row", "m.before", "m.start", "m.end", "m.value")
             .join(sure_patterns(found, docs), "before").withColumn("rank", _likely_kind(F.col("value"), F.col("kinds")))
             .where("rank IS NOT NULL").groupBy("row")
             .agg(F.collect_list(F.struct("start", "rank", "end")).alias("added")))
    known = F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["rank"].alias("rank"), m["end"].alias("end")))
    counts = [F.size(F.filter("known", _with(i, _of_rank))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    every = F.when(F.col("added").isNull(), known).otherwise(F.array_sort(F.concat(known, "added")))
    return found.join(added, "row", "left").select("doc_id", *counts, _listing(known).alias("base_spans"),
                                                   _listing(every).alias("spans"))
