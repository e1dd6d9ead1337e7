"""Removing personal data, and the terms of a text that would reveal it.

Addresses, IPs, card and phone numbers are found by pattern.  A word can give such an entity away
even after its removal, when it is rarely seen without it.  Over the whole corpus, a term's pointwise
mutual information with an entity, as a share of the entity's own information content, tells how much
of the entity the term discloses: 1 if the term appears only beside it, 0 if it tells nothing.  Terms
over one threshold are generalised to a class of words, those over a higher one are removed.

Copies of one text prove nothing about a term, as everything in them occurs together.  A term is
therefore only judged when it shares several independent texts with the entity: texts that mostly
repeat the wording of others with that entity don't count towards them.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the anchor keep matching linear in the text's length; the matches are
#: those of the plain patterns (local part @ domain; four numbers; digits with single separators; +digits).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't hold the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Wording is compared by runs of so many words.
RUN_WORDS = 4
WORD = r"[\p{L}\p{N}]+(?:['’_-][\p{L}\p{N}]+)*+"
_SPANS = ("array<struct<start:bigint,kind_no:int,end:bigint,kind:string,first_byte:bigint,last_byte:bigint,"
          "value:string>>")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    numbers = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.left(part(p), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(value)).otherwise(False)
    return count.between(10, 15) if kind == "phone" else F.lit(True)


def _placed(between: Column, found: Column, kind: str, kind_no: int) -> Column:
    """The matches ``found`` as spans, with positions in code points and in bytes.

    ``between`` holds the text before each match; the lengths of both add up to positions."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("byte"),
                     F.array().cast(_SPANS).alias("spans"))

    def step(a: Column, pair: Column) -> Column:
        at = a["at"] + F.length(pair["before"])
        byte = a["byte"] + F.octet_length(pair["before"])
        end, last = at + F.length(pair["value"]), byte + F.octet_length(pair["value"])
        span = F.struct(at.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"),
                        byte.alias("first_byte"), last.alias("last_byte"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), last.alias("byte"), F.concat(a["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda b, v: F.struct(b.alias("before"), v.alias("value")))
    return F.aggregate(pairs, start, step, lambda a: a["spans"])


def with_base_spans(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``spans``: the valid matches of all four kinds by start and kind; none for a null text."""
    none, kept = F.array().cast(_SPANS), rows.columns
    possible = lambda kind: F.instr(text, NEEDS[kind]) > 0 if kind in NEEDS else F.lit(True)
    found = rows.select(*kept, *(F.when(possible(k), F.regexp_extract_all(text, F.lit(PATTERNS[k]), 0)).alias(k)
                                 for k in KINDS))

    def valid(kind: str, kind_no: int) -> Column:
        spans = _placed(F.split(text, PATTERNS[kind], -1), F.col(kind), kind, kind_no)
        return F.when(F.size(kind) > 0, F.filter(spans, lambda s: _valid(kind, s["value"]))).otherwise(none)

    return found.select(*kept, F.array_sort(F.concat(*(valid(k, no) for no, k in enumerate(KINDS)))).alias("spans"))


def entity(span: Column) -> Column:
    """One name for an entity however it is written."""
    return F.concat_ws(":", span["kind"], F.when(span["kind"].isin("card", "phone"), _digits(span["value"]))
                       .otherwise(F.lower(span["value"])))


def _terms(text: str) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))


def repeated_rows(found: DataFrame) -> DataFrame:
    """``row_no`` of the rows of ``found`` whose text a row with a smaller number has too."""
    texts = stored(found.select("row_no", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest")), "digests")
    first = stored(texts.groupBy("digest").agg(F.min("row_no").alias("first"), F.count("*").alias("n")).where("n > 1"), "copied")
    return stored(texts.join(first, "digest").where("row_no > first").select("row_no"), "repeats")


def independent_texts(shared: DataFrame) -> DataFrame:
    """``entity, text_no`` of the texts that don't just repeat others with the same entity.

    At least a third of a text's runs of words have to be in no text that comes before it."""
    words = shared.select("entity", "text_no", F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - RUN_WORDS, F.lit(0)))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(RUN_WORDS))))
    # Written first, as a filter on the runs would otherwise move ahead and find all words again for each run.
    some = stored(words.select("entity", "text_no", F.array_distinct(runs).alias("runs")), "runs")
    first = (some.select("entity", F.struct("text_no", F.size("runs").alias("runs")).alias("text"), F.explode("runs").alias("run"))
             .groupBy("entity", "run").agg(F.min("text").alias("text")))
    return first.groupBy("entity", "text").agg(F.count("*").alias("new")).where(
        F.col("new") * 3 >= F.col("text.runs")).select("entity", "text.text_no")


def revealing_terms(found: DataFrame, generalise: float = 0.85, remove: float = 0.95, support: int = 3) -> DataFrame:
    """``entity, term, remove`` for the terms that disclose an entity.

    ``found`` has ``row_no``, ``text`` and ``spans`` of every document.  A term is judged from ``support``
    shared independent texts on; equal texts count once."""
    texts = found.join(repeated_rows(found), "row_no", "left_anti")
    held = texts.where(F.size("spans") > 0).select(
        F.explode(F.array_distinct(F.transform("spans", entity))).alias("entity"), F.xxhash64("text").alias("text_no"), "text")
    entities = stored(held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= support), "entities")
    shared = held.join(entities, "entity").select("entity", "text_no", "text")
    independent = stored(independent_texts(shared).withColumn("counts", F.lit(True)), "independent")
    together = stored(shared.join(independent, ["entity", "text_no"], "left")
                      .select("entity", "counts", F.explode(_terms("text")).alias("term"))
                      .groupBy("entity", "term").agg(F.count("*").alias("together"), F.count("counts").alias("independent"))
                      .where(F.col("independent") >= support), "together")
    # How many of all different texts hold each term in question.
    terms = (texts.select(F.explode(_terms("text")).alias("term")).join(together.select("term").distinct(), "term")
             .groupBy("term").agg(F.count("*").alias("n_term")))
    total = F.lit(float(max(texts.count(), 1)))
    information = F.log(total / F.col("n_entity"))
    mutual = F.log(F.col("together") * total / (F.col("n_entity") * F.col("n_term")))
    return (together.join(terms, "term").join(entities, "entity")
            .withColumn("disclosed", F.when(information > 0, mutual / information).otherwise(0.0))
            .where(F.col("disclosed") >= generalise)
            .select("entity", "term", (F.col("disclosed") >= remove).alias("remove")))


def _general(term: Column) -> Column:
    """The class of words that a generalised term stands for."""
    return (F.when(term.rlike(r"^\p{N}+$"), "[NUMBER]").when(term.rlike(r"\p{N}"), "[CODE]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]"))


def _cleaned(text: str) -> Column:
    """The text with every span replaced: entities by their kind, terms by a class of words or nothing."""
    data = F.col(text).cast("binary")
    cut = lambda a, b: F.substring(data, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int")).cast("string")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        label = F.when(s["kind"] != "term", F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).when(
            F.array_contains("removed", F.lower(s["value"])), "").otherwise(_general(s["value"]))
        fresh = s["first_byte"] >= a["at"]  # an overlapping span only takes more of the text away
        return F.struct(F.greatest(a["at"], s["last_byte"]).alias("at"), F.when(fresh, F.concat(
            a["parts"], F.array(cut(a["at"], s["first_byte"]), label))).otherwise(a["parts"]).alias("parts"))

    joined = F.aggregate("spans", start, step, lambda a: F.concat(
        F.array_join(a["parts"], ""), cut(a["at"], F.octet_length(text).cast("bigint"))))
    return F.when(F.size("spans") > 0, joined).otherwise(F.col(text))


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``spans`` and ``clean_text``.

    ``docs`` needs a column ``text``.  ``spans`` lists start, kind, end (code points, end exclusive) and
    value of all personal data and revealing terms, ordered by start and kind; kinds are email, ip, card,
    phone and term.  A null text stays null and has no spans.  Repeated rows are kept.  ``thresholds``:
    see ``revealing_terms``."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text"))
    found = stored(with_base_spans(rows, "text").select("row", "spans", F.monotonically_increasing_id().alias("row_no")),
                   "personal")
    texts = found.select("row_no", F.col("row.text").alias("text"), "spans")
    # A term gives its entity away in every text, also where the entity isn't spelled out.
    terms = stored(revealing_terms(texts, **thresholds).groupBy("term").agg(F.bool_or("remove").alias("remove")), "terms")
    own = stored(texts.select("row_no", F.explode(_terms("text")).alias("term")).join(terms, "term")
                 .groupBy("row_no").agg(F.collect_set("term").alias("terms"),
                                        F.collect_set(F.when(F.col("remove"), F.col("term"))).alias("removed")), "own_terms")
    letter = r"[\p{L}\p{N}]"
    pattern = F.concat(F.lit(rf"(?iu)(?<!{letter})(?<!{letter}['’_-])(?:"), F.array_join("terms", "|"),
                       F.lit(rf")(?!['’_-]?{letter})"))
    text = F.col("row.text")
    marked = found.join(own, "row_no", "left").select("row", "spans", "removed", F.when(
        F.col("terms").isNotNull(), pattern).alias("pattern"))
    marked = marked.select("row", "spans", "removed", F.when(F.col("pattern").isNotNull(), F.filter(
        _placed(F.split(text, F.col("pattern"), -1), F.regexp_extract_all(text, F.col("pattern"), 0), "term", len(KINDS)),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))).alias("added"))
    spans = F.when(F.size("added") > 0, F.array_sort(F.concat("spans", "added"))).otherwise(F.col("spans"))
    return marked.select("row", "removed", spans.alias("spans")).select("row", "spans", _cleaned("row.text").alias("clean_text"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
