"""Personal data in texts by weak supervision.

Strict patterns with checks (octets, checksum, number of digits) find the
usual forms of e-mail and IP addresses, card and phone numbers.  Looser
patterns find what may be another form of them.  Several labelers vote on each
find: its pattern, its check, lists of known codes, the words before it and
the characters around it.  Expectation-maximisation over the whole corpus
estimates how reliable each labeler is, without labelled data, and its
verdicts train a span classifier that decides on the looser finds.

Everything runs in Spark's own column functions.  Texts are read once; only
the finds are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from closebook.llm.texts import filled
from closebook.sources.scratch import materialize

KINDS = ["email", "ip", "card", "phone"]


class Pattern(NamedTuple):
    """A form of one kind; the usual forms count wherever their check holds."""

    kind: str
    regex: str
    usual: bool


# Matches start where a run of their characters starts or the last match ended,
# and repeats never give back: each text is passed once, however long its runs.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = [
    Pattern("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    # A run of digits with single separators, of 12 to 19 digits.
    Pattern("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", True),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    # "jo (at) example.com" and "jo at example dot com", but not "looked at it. Then".
    Pattern("email", rf"(?<!{LOCAL}){LOCAL}++(?: ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++"
                     r"| at [A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)++)", False),
    Pattern("ip", r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])", False),
    Pattern("phone", r"(?<![0-9A-Za-z+])(?<![0-9][ ().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
                     r"(?![0-9A-Za-z]|[ .-][0-9])", False),
]

# Codes that real addresses and numbers begin or end with.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|[a-z]{2})$",
    "ip": r"^([1-9]|1[0-9]|[2-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|^[23][0-9A-Fa-f]{3}:",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^\+?[^0-9]*(1[^0-9]*)?[2-9]",
}
# Words before a find that speak for its kind, and others that speak against any.
CUES = {
    "email": r"\b(e-?mail|mail|contact|write|address|adresse|correo|courriel)\b",
    "ip": r"\b(ip|ipv4|ipv6|host|server|client|address|adresse)\b",
    "card": r"\b(card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\b",
    "phone": r"\b(phone|tel|telephone|mobile|cell|call|fax|telefon|teléfono|téléphone)\b",
}
OTHER_CUES = r"\b(order|invoice|isbn|issn|version|serial|token|hash|id|ref|reference|doi)\b"
BEFORE_CHARS = 40

class Labeler(NamedTuple):
    """How often a labeler is first assumed to vote 1 on true and on false finds."""

    name: str
    on_true: float
    on_false: float


LABELERS = [
    Labeler("usual", 0.95, 0.3),
    Labeler("valid", 0.99, 0.3),
    Labeler("known", 0.9, 0.5),
    Labeler("context", 0.95, 0.05),
    Labeler("alone", 0.95, 0.6),
]
# Finds that these assumptions weigh as much as.
ASSUMED = 10
# Buckets of the classifier's hashed features, which bound its size.
BUCKETS = 1024


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def finds(docs: DataFrame) -> DataFrame:
    """``row``, doc_id and the finds of each pattern in each text, with what lies between them."""
    text = F.col("text")
    hits = F.filter(F.array(*[
        F.struct(F.lit(k).alias("form"), F.lit(p.regex).alias("regex"), F.regexp_extract_all(text, F.lit(p.regex), F.lit(0)).alias("found"))
        for k, p in enumerate(PATTERNS)]), lambda hit: F.size(hit["found"]) > 0)
    cut = F.transform(hits, lambda hit: F.struct(
        hit["form"].alias("form"), hit["found"].alias("found"),
        F.transform(F.split(text, hit["regex"], -1), lambda gap: F.struct(
            F.length(gap).alias("size"), F.right(gap, F.lit(BEFORE_CHARS)).alias("end"), F.left(gap, F.lit(1)).alias("start"))
        ).alias("gaps")))
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", filled("text").alias("text"))
                       .select("row", "doc_id", cut.alias("hits")))


def candidate_spans(found: DataFrame) -> DataFrame:
    """One row per find: row, kind, start, end (exclusive), found, certain and the labelers' votes.

    A vote is 1 (personal data), 0 (not) or -1 (no opinion).
    """
    entries = found.select("row", F.explode("hits").alias("hit")).select(
        "row", "hit.form", F.posexplode(F.arrays_zip(
            F.col("hit.found").alias("found"), F.col("hit.gaps").alias("gap"),
            F.slice("hit.gaps", F.lit(2), F.size("hit.gaps")).alias("next"))).alias("at", "entry")).select(
        "row", "form", "at", F.col("entry.found").alias("found"), "entry.gap", F.col("entry.next.start").alias("after")).filter(
        "found is not null")  # What follows the last find is no entry.
    so_far = Window.partitionBy("row", "form").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap.size") + F.length("found")).over(so_far)
    kind, usual = (F.element_at(F.array(*[F.lit(getattr(p, name)) for p in PATTERNS]), F.col("form") + 1)
                   for name in ("kind", "usual"))
    spans = entries.select("row", kind.alias("kind"), usual.alias("usual"), (end - F.length("found")).alias("start"),
                           end.alias("end"), "found", F.lower("gap.end").alias("before"), "after")

    n = F.length(digits(F.col("found")))
    octets = F.forall(F.split("found", r"\."), lambda part: F.coalesce(part.try_cast("double") <= 255, F.lit(False)))
    valid = (F.when(F.col("kind") == "card", F.call_function("luhn_check", digits(F.col("found"))))
             .when(F.col("kind") == "phone", n.between(9, 15))
             .when((F.col("kind") == "ip") & F.col("usual"), octets).otherwise(True))
    context = (F.when(F.col("before").rlike(OTHER_CUES), 0).when(by_kind(CUES, "before"), 1).otherwise(-1))
    alone = ~F.right("before", F.lit(1)).rlike(r"[\p{L}\p{N}]") & ~F.coalesce("after", F.lit("")).rlike(r"[\p{L}\p{N}]")
    # Another form than the usual one speaks neither for nor against.
    votes = {"usual": F.when(F.col("usual"), 1).otherwise(-1), "valid": valid, "known": by_kind(KNOWN, "found"), "context": context, "alone": alone}
    return spans.select("*", F.array(*[votes[labeler.name].cast("int") for labeler in LABELERS]).alias("votes"),
                        (F.col("usual") & valid).alias("certain"))


def by_kind(patterns: Mapping[str, str], column: str) -> Column:
    """Whether a column matches the pattern of the row's kind."""
    found = F.lit(False)
    for kind, regex in patterns.items():
        found = F.when(F.col("kind") == kind, F.col(column).rlike(regex)).otherwise(found)
    return found


def estimate_truth(counts: Mapping[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that finds with certain votes are true, by expectation-maximisation.

    ``counts`` tells how often each combination of votes occurs.  Labelers are
    taken to err independently of each other, and finds to be true as often as
    not: an estimated share of true ones would let a large majority win over
    what the labelers say.
    """
    rates = [(labeler.on_true, labeler.on_false) for labeler in LABELERS]
    truth = {}
    for _ in range(rounds):
        for votes in counts:
            given = [(right, wrong) if vote else (1 - right, 1 - wrong) for vote, (right, wrong) in zip(votes, rates) if vote >= 0]
            total = sum(math.log(right / wrong) for right, wrong in given)
            truth[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))
        true, false = ([(votes, n * abs(side - truth[votes])) for votes, n in counts.items()] for side in (0, 1))
        rates = [(_rate(true, k, labeler.on_true), _rate(false, k, labeler.on_false)) for k, labeler in enumerate(LABELERS)]
    return truth


def _rate(weighted: list[tuple[tuple[int, ...], float]], k: int, assumed: float) -> float:
    """Share of the weight, where labeler ``k`` has an opinion, on which it votes 1."""
    given = [(votes[k], n) for votes, n in weighted if votes[k] >= 0]
    return (ASSUMED * assumed + sum(vote * n for vote, n in given)) / (ASSUMED + sum(n for _, n in given))


def features() -> Column:
    """Hashed features of a span: check, context, shape and the word before it.

    The pattern that found it is left out, so that other forms have a chance.
    """
    shape = F.regexp_replace(F.regexp_replace("found", r"\p{L}+", "x"), "[0-9]", "9")
    values = [F.element_at("votes", 2), F.element_at("votes", 4), F.concat("kind", F.left(shape, F.lit(24))),
              F.concat("kind", F.regexp_extract("before", r"(\S*)\s*$", 1))]
    return F.array(*[F.struct(F.lit(k).alias("family"), F.pmod(F.xxhash64(v), F.lit(BUCKETS)).alias("bucket"))
                     for k, v in enumerate(values)])


def accepted_spans(spans: DataFrame) -> DataFrame:
    """Spans whose form is not certain but that the trained classifier takes for personal data."""
    # At most 3 ** 5 combinations of votes.
    counts = {tuple(row["votes"]): row["count"] for row in spans.groupBy("votes").count().collect()}
    truth = estimate_truth(counts)
    true, false = (1 + sum(n * abs(side - truth[votes]) for votes, n in counts.items()) for side in (0, 1))
    judged = spans.join(F.broadcast(spans.sparkSession.createDataFrame(
        [(list(votes), p) for votes, p in truth.items()], "votes array<int>, truth double")), "votes")

    # Naive Bayes.  One more find, as often true as all are, keeps a rare feature from telling much.
    share = true / (true + false)
    weights = judged.select("truth", F.explode(features()).alias("feature")).groupBy("feature").agg(F.log(
        (F.sum("truth") + share) / true / ((F.sum(1 - F.col("truth")) + 1 - share) / false)).alias("weight"))
    span = ["row", "kind", "start", "end"]
    return (spans.filter("not certain").select(*span, F.explode(features()).alias("feature"))
            .join(F.broadcast(weights), "feature").groupBy(*span).agg(F.sum("weight").alias("weight"))
            .filter("weight > 0").select(*span))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each text: doc_id, certain and spans.

    Both are arrays of (start, kind, end), in code points with an exclusive
    end, by start and then in the order of ``KINDS``.  ``certain`` has the
    usual forms whose check holds; ``spans`` also has what the classifier adds,
    which never overlaps a certain one.  One row per input row, repeated ones
    included; a NULL or empty text has empty arrays.  Other columns are ignored.
    """
    found = finds(docs)
    spans = materialize(candidate_spans(found))
    every = spans.filter("certain").select("row", "kind", "start", "end", F.lit(True).alias("certain")).union(
        accepted_spans(spans).withColumn("certain", F.lit(False)))
    # Running bounds of the certain spans before and after each one.
    order = Window.partitionBy("row").orderBy("start", "end")
    certain_end = F.max(F.when(F.col("certain"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    certain_start = F.min(F.when(F.col("certain"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(certain_end, F.lit(0)) <= F.col("start")) & (F.coalesce(certain_start, F.col("end")) >= F.col("end"))
    place = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "kind", "end", "certain")
    listed = every.withColumn("free", free).filter("certain or free").groupBy("row").agg(
        F.array_sort(F.collect_list(place)).alias("all"))

    def plain(array: Column) -> Column:
        return F.transform(array, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    spans_of = F.coalesce("all", F.expr("array()").cast("array<struct<start:long,order:long,kind:string,end:long,certain:boolean>>"))
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", spans_of.alias("all")).select(
        "doc_id", plain(F.filter("all", lambda s: s["certain"])).alias("certain"), plain(F.col("all")).alias("spans"))


def number_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
