"""Personal data and terms that give it away, with built-in Spark functions only.

Addresses, card and phone numbers are found by pattern. A term beside one of them may identify the
same person: how strongly follows from the corpus. If a term keeps company with one address far
more often than chance, knowing the term reveals the address. The pointwise mutual information of
the two, as a share of the address's own information, measures that; terms above a threshold are
treated like personal data wherever they stand, as they disclose the person most where the address
is missing. Every text is read as a whole; evidence is any word within `reach` characters of the
address, on its line or on others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import broadcast_if_small

_LOCAL = "A-Za-z0-9._%+-"
#: Patterns of the four kinds, written so that no text makes them backtrack over long runs.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_NO_WORD = r"[^\p{L}\p{N}]"
#: What a mark in the text stands for; a revealing term becomes TERM.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


_NO_SPANS = "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"


def _spans(text: Column, kind: str, found: Column) -> Column:
    """Valid ones of the matches found: kind, start, end (code points, end exclusive) and value, in order."""

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(_valid(kind, pair["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    between = F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(found))
    pairs = F.zip_with(found, between, lambda value, before: F.struct(value.alias("value"), before.alias("before")))
    walked = F.aggregate(pairs, F.expr(f"struct(0 as at, {_NO_SPANS} as spans)"), step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(F.expr(_NO_SPANS))


def find_private_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds `spans`, all personal data of a text by kind and then start. NULL counts as empty.

    A column named spans is replaced; repeated rows give equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sign = {"email": "@", "phone": "+", "ip": ".", "card": ""}
    matches = F.struct(*(F.when(F.contains(text, F.lit(sign[k])), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(F.expr("cast(array() as array<string>)")).alias(k) for k, p in PATTERNS.items()))
    return docs.withColumn("spans", matches).withColumn("spans", F.concat(*(_spans(text, k, F.col("spans")[k]) for k in PATTERNS)))


def _words(text: Column) -> Column:
    """Different runs of letters and digits, in lower case."""
    return F.array_distinct(F.transform(F.split(text, _NO_WORD + "+"), F.lower))


def _places(text: Column, terms: Column) -> Column:
    """Every place of the given terms in the text, in order, like `spans`."""

    def step(state: Column, word: Column) -> Column:
        end = state["at"] + F.length(word)
        span = F.struct(F.lit("term").alias("kind"), state["at"].alias("start"), end.alias("end"), F.lower(word).alias("value"))
        return F.struct((end + 1).alias("at"), F.when(F.array_contains(terms, F.lower(word)), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.split(text, _NO_WORD, -1), F.expr(f"struct(0 as at, {_NO_SPANS} as spans)"), step, lambda state: state["spans"])


def revealing_terms(docs: DataFrame, reach: int = 60, support: int = 5, threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Terms that disclose personal data, each once, in the column term.

    A pair of address and term seen together in fewer than `support` different texts is no evidence.
    Otherwise the term discloses the address if log(P(address | term) / P(address)) is at least
    `threshold` times -log P(address), with shares of all documents.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))

    def with_context(span: Column) -> Column:
        low = F.greatest(span["start"] - reach, F.lit(0))
        before = F.substring(text, low + 1, span["start"] - low)
        after = F.substring(text, span["end"] + 1, F.lit(reach))
        # The outermost word of each side may be cut there, so it does not count.
        before = F.when(F.length(before) == reach, F.regexp_replace(before, r"^[\p{L}\p{N}]+", " ")).otherwise(before)
        after = F.when(F.length(after) == reach, F.regexp_replace(after, r"[\p{L}\p{N}]+$", " ")).otherwise(after)
        return F.struct(span["value"].alias("entity"), F.concat_ws(" ", before, after).alias("context"))

    found = find_private_data(docs, text_column).where(F.size("spans") > 0)
    near = found.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.explode(F.transform("spans", with_context)).alias("s")).select("id", "text_key", "s.*")
    near = near.where(F.col("entity").isNotNull()).checkpoint()
    beside = near.select("id", "text_key", "entity", F.explode(_words(F.col("context"))).alias("term")).where(F.length("term") >= 3)

    pairs = beside.distinct().groupBy("entity", "term", "text_key").agg(F.count("*").alias("rows"))
    pairs = pairs.groupBy("entity", "term").agg(F.sum("rows").alias("together"), F.count("*").alias("different")).where(F.col("different") >= support).checkpoint()
    # Words are counted before the join, as most texts are full of words that stand beside some address.
    with_term = docs.select(F.explode(_words(text)).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    with_entity = near.select("id", "text_key", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = docs.count()
    known = with_term.join(broadcast_if_small(pairs), "term").join(with_entity, "entity")
    information = F.log(total / F.col("with_entity"))
    shared = F.log(F.col("together") * total / (F.greatest("with_term", "together") * F.col("with_entity")))
    return known.where((information > 0) & (shared >= threshold * information)).select("term").distinct()


def mark_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """Adds `spans`: personal data by kind and start, then every place of the terms that reveal some.

    A term is marked in all documents, with or without the address, and also inside an address.
    Settings are those of `revealing_terms`. Rows with equal id and text get equal spans.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    disclosing = broadcast_if_small(revealing_terms(docs, id_column=id_column, text_column=text_column, **settings).checkpoint())
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"))
    terms = docs.select(key.alias("of"), F.explode(_words(text)).alias("term")).join(disclosing, "term").groupBy("of").agg(F.collect_set("term").alias("terms"))
    terms = broadcast_if_small(terms.checkpoint())  # its columns are named through it, as documents may have such names too
    marked = find_private_data(docs, text_column)
    text = F.coalesce(marked[text_column], F.lit(""))
    own = F.struct(marked[id_column].alias("id"), F.xxhash64(text).alias("text_key"))
    places = F.when(terms["terms"].isNotNull(), _places(text, terms["terms"])).otherwise(F.expr(_NO_SPANS))
    return marked.join(terms, own.eqNullSafe(terms["of"]), "left").select(
        *(marked[c] for c in docs.columns if c != "spans"), F.concat(marked["spans"], places).alias("spans"))


def sanitised(marked: DataFrame, text_column: str = "text") -> DataFrame:
    """Replaces every span of the text by its kind's label and drops `spans`. NULL stays NULL.

    Of spans that start together, the longest gives the label.
    """
    text = F.col(text_column)
    label = F.create_map(*(F.lit(x) for pair in LABELS.items() for x in pair))

    def step(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]  # otherwise it overlaps the span before
        added = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), label[span["kind"]])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(ahead, added).otherwise(state["out"]).alias("out"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return marked.withColumn(text_column, F.when(F.size("spans") > 0, clean).otherwise(text)).drop("spans")
