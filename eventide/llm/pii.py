"""Personal data: fixed patterns, and terms that give protected values away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  They are the
protected entities.  Information theory then finds what else discloses them: a term that
stands near an entity far more often than its frequency in the corpus explains carries
information about it.  The share of the entity's own information that a term reveals is

    disclosure = log(p(term | near entity) / p(term nearby)) / -log p(entity nearby)

Terms above ``remove`` are removed, those above ``generalise`` become a general label.
Everything is counted over distinct texts, so that copies prove nothing and hide nothing.
A line that different texts share, such as a signature, is evidence in each of them.

Everything runs as DataFrame expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace
from eventide.sources.tables import read_table

#: What each kind looks like.  Possessive quantifiers and the look-behinds give the same
#: matches as plain ones, but keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap sign without which a pattern can't match.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = "term"
_NO_SPANS = "CAST(array() AS array<struct<start:int,rank:int,kind:string,end:int,value:string>>)"
#: Words before and after an entity that count as near.
NEAR_WORDS = 5
#: Distinct surroundings, told apart by text, in which a term must stand near an entity.
MIN_EVIDENCE = 3
#: Texts with disclosing terms whose 8-byte keys are sent to all executors (some 100 MB); more
#: are joined by a shuffle.
BROADCAST_KEYS = 4_000_000
LABELS = {"email": "[email]", "ip": "[address]", "card": "[number]", "phone": "[phone]"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second from the right counts double."""
    places = F.transform(F.split(F.reverse(value), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    value = match["value"]
    if kind == "ip":
        return ~value.rlike(r"(^|\.)0*([1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches as ``start, end, value``, in code points.

    The pieces between matches and the matches themselves add up to the positions.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    empty = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,value:string>>) AS found)")

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), acc["found"]).otherwise(
            F.concat(acc["found"], F.array(span))).alias("found"))

    return F.aggregate(pieces, empty, step, lambda acc: acc["found"])


def _spans(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        m["end"].alias("end"), m["value"].alias("value")))


def base_spans(text: Column) -> Column:
    """Array of ``start, rank, kind, end, value`` of all patterns, sorted; ``rank`` orders kinds."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(matches(text, F.lit(pattern)), partial(_valid, kind))
        likely = text.contains(SIGNS[kind]) if SIGNS[kind] else text.rlike(r"[0-9][\x20-]?[0-9]")
        found.append(F.when(likely, _spans(valid, rank, kind)).otherwise(F.expr(_NO_SPANS)))
    return F.array_sort(F.concat(*found))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _surroundings(texts: DataFrame) -> DataFrame:
    """``kind, entity, around, times`` for each set of words near a protected value in each text."""
    spans = texts.select("text", F.explode(base_spans(F.col("text"))).alias("s"))

    def first_words(part: Column) -> Column:
        # An empty piece before the first space, the words, and all that follows as the last piece.
        words = F.split(part, r"[\x20\x09-\x0D]+", NEAR_WORDS + 2)
        return F.transform(F.slice(F.filter(words, lambda w: w != ""), 1, NEAR_WORDS), F.lower)

    left = F.transform(first_words(F.reverse(F.expr("substring(text, 1, s.start)"))), F.reverse)
    right = first_words(F.expr("substring(text, s.end + 1)"))
    return spans.select(
        F.xxhash64("text").alias("key"), F.col("s.kind").alias("kind"), F.lower("s.value").alias("entity"),
        F.array_distinct(F.concat(left, right)).alias("around")) \
        .groupBy("key", "kind", "entity", "around").agg(F.count("*").alias("times")).drop("key")


def disclosing_terms(docs: DataFrame, work: Workspace, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """``term, entity, label`` of the terms in ``docs(text)`` that disclose a protected value.

    ``label`` is what replaces the term; it is empty for terms to remove.  A term that
    discloses several values is listed for the one that it says most about.
    """
    texts = work.store(docs.select("text").distinct())
    near = work.store(_surroundings(texts))
    enough = F.count("*") >= MIN_EVIDENCE
    entities = near.groupBy("kind", "entity").agg(F.sum("times").alias("seen"), enough.alias("enough")) \
        .where("enough").drop("enough")
    pairs = work.store(near.select("kind", "entity", "times", F.explode("around").alias("term"))
                       .groupBy("kind", "entity", "term").agg(F.sum("times").alias("together"), enough.alias("enough"))
                       .where("enough").drop("enough").join(entities, ["kind", "entity"]))
    uses = work.store(texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term")
                      .agg(F.count("*").alias("uses")))
    total = uses.agg(F.sum("uses")).first()[0] or 1
    near_any = 2.0 * NEAR_WORDS / total  # the chance that a given word stands near a random place
    share = F.log(F.col("together") / F.col("seen") / F.least(F.lit(1.0), F.col("uses") * near_any)) \
        / F.log(F.greatest(1 / (F.col("seen") * near_any), F.lit(2.0)))
    general = F.element_at(F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair]), F.col("kind"))
    best = F.max(F.struct("share", "entity", F.when(F.col("share") >= remove, "").otherwise(general).alias("label")))
    return work.store(pairs.join(uses, "term").withColumn("share", share).where(F.col("share") >= generalise)
                      .groupBy("term").agg(best.alias("best")).select("term", "best.entity", "best.label"))


def personal_data(docs: DataFrame, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text)``, and the text without it.

    Returns ``doc_id``, ``base`` and ``spans`` (arrays of ``start, rank, kind, end, value``
    in code points; the second also has disclosing terms, as kind ``term``) and
    ``clean_text``, in which all spans are replaced by labels or removed.

    Null texts count as empty.  Where spans of different kinds overlap, the clean text
    has the label of the first one for its part and that of the next for the rest.
    Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "pii")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = disclosing_terms(own, work, generalise, remove)
    key = F.xxhash64("text")
    # Texts with such terms; stored, so that Spark knows the size and can broadcast a small table.
    holders = work.store(own.select(key.alias("key"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                         .join(terms, "term").distinct().groupBy("key").agg(
                             F.map_from_entries(F.collect_list(F.struct("term", "label"))).alias("labels")))
    quoted = F.array_join(F.transform(F.map_keys("labels"), lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![^\x20\x09-\x0D])(?:"), quoted, F.lit(r")(?![^\x20\x09-\x0D])"))
    more = F.when(F.col("labels").isNull(), F.expr(_NO_SPANS)).otherwise(
        _spans(matches(F.col("text"), pattern), len(PATTERNS), TERM))
    # Only the few texts that hold such terms are shuffled; all others are told apart by their key.
    held = holders.select(F.col("key").alias("held"))
    if holders.count() <= BROADCAST_KEYS:
        held = F.broadcast(held)
    keyed = own.withColumn("own_key", key)
    holding = F.col("own_key") == F.col("held")
    plain = keyed.join(held, holding, "left_anti").withColumn("labels", F.lit(None).cast("map<string,string>"))
    found = plain.drop("own_key").unionByName(
        keyed.join(held, holding, "left_semi").join(holders, F.col("own_key") == F.col("key")).drop("own_key", "key")) \
        .select("doc_id", "text", "labels", base_spans(F.col("text")).alias("base"), more.alias("terms")) \
        .select("doc_id", "text", "labels", "base", F.array_sort(F.concat("base", "terms")).alias("spans"))
    return found.select("doc_id", "base", "spans", _cleaned().alias("clean_text"))


def _cleaned() -> Column:
    """``text`` with each of ``spans`` replaced by its label."""
    general = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])

    def step(acc: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        label = F.coalesce(general[span["kind"]], F.col("labels")[F.lower(span["value"])], F.lit(""))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.concat(acc["out"], between, F.when(
            span["end"] > acc["at"], label).otherwise("")).alias("out"))

    return F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, the places of all spans, and the text without them."""
    found = personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), "clean_text")
