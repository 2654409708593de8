"""Secrets in texts, found with a trigram inverted index and exact patterns.

Every rule is a regular expression together with the words that any match must
contain. The words give a Boolean trigram query: any of the words, and of each
word all trigrams. An index of postings (trigram, document) answers the
queries; only documents in the intersection are scanned with the rule's
pattern. Rules without a mandatory word have no trigram to ask for and scan
every text. All work is done by Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` is a Java regular expression without capturing groups but for
    one around the secret itself; a match counts if that group has
    ``least`` characters or more. ``words`` are lower-case texts of which each
    match holds at least one, in either case; without them every text is scanned.
    """

    kind: str
    pattern: str
    least: int = 1
    words: tuple[str, ...] = ()


RULES = (
    Rule("assign", r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
                   r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         6, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20, ("akia",)),
    Rule("hex", r"([0-9a-f]{24,})", 24),
    Rule("key_block", r"(-----BEGIN [A-Z ]*PRIVATE KEY-----)", 1, ("private key-----",)),
    Rule("code_host", r"(gh[oprsu]_[A-Za-z0-9]+)", 40, ("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("chat", r"(xox[abprs]-[A-Za-z0-9-]+)", 20, ("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-")),
    Rule("web_token", r"(eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 30, ("eyj",)),
)


def trigrams(word: str) -> list[str]:
    """The trigrams that any text with ``word`` in it holds."""
    return [word[i:i + 3] for i in range(len(word) - 2)]


def postings(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Inverted index: a row (``trigram``, ``id``) for each trigram of the rules' queries that a text holds."""
    asked = sorted({t for rule in rules for word in rule.words for t in trigrams(word)})
    low = texts.select("id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in asked]))
    return low.select("id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document that some rule's trigram query accepts: ``id`` and ``kinds``, the rules to verify."""
    query = [(rule.kind, word, t) for rule in rules for word in rule.words for t in sorted(set(trigrams(word)))]
    query = index.sparkSession.createDataFrame(query, "kind string, word string, trigram string")
    needed = query.groupBy("kind", "word").agg(F.count("*").alias("needed"))
    found = (index.join(F.broadcast(query), "trigram").groupBy("id", "kind", "word").agg(F.count("*").alias("n"))
             .join(F.broadcast(needed), ["kind", "word"]).where("n >= needed"))
    return found.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """All leftmost, non-overlapping matches as (start, end, kind), in code points, end exclusive.

    The pattern is anchored where the last match ended and takes the text in
    between as its first group, so the lengths of gaps and matches add up to
    positions in one pass over the text.
    """
    step = rf"\G([\s\S]*?)({rule.pattern})"
    parts = [F.regexp_extract_all(text, F.lit(step), F.lit(group)) for group in (1, 2, 3)]
    matches = F.arrays_zip(*[part.alias(name) for part, name in zip(parts, ("gap", "all", "secret"))])
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string>>").alias("found"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["all"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(match["secret"]) >= rule.least,
                                                F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(matches, begun, add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string>>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (``start``, ``end``, ``kind``), by start, then in the rules' order.

    Positions count code points from 0, the end is exclusive. Null and empty
    texts have an empty array. Matches of one rule never overlap; those of
    different rules may. Rows may repeat, and an id may be null; all other
    columns stay as they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Once it is written, its size is known, and no text is shuffled to meet a small table.
    accepted = stored(candidates(postings(texts, rules), rules).select(
        F.struct("id").alias("_scan_key"), F.col("kinds").alias("_scan_kinds")), "scan_candidates")
    joined = (docs.withColumn("_scan_key", F.struct(F.col(id_col).alias("id")))
              .join(accepted, "_scan_key", "left")  # structs with null fields are equal
              .drop("_scan_key"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = [F.when(F.array_contains("_scan_kinds", rule.kind), spans(text, rule)).otherwise(none)
             if rule.words else spans(text, rule) for rule in rules]
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    keyed = F.transform(F.flatten(F.array(*found)), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return joined.withColumn("secrets", F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).drop("_scan_kinds")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span in ``secrets`` by ``mark``; overlapping and touching spans become one mark.

    Texts without secrets, null ones included, stay as they are.
    """
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.col(text_col)

    def cut(state: Column, span: Column) -> Column:
        gap = text.substr(state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when((span["start"] <= state["at"]) & (state["at"] > 0), state["out"])
                        .otherwise(F.concat(state["out"], gap, F.lit(mark))).alias("out"))

    clean = F.aggregate("secrets", begun, cut,
                        lambda state: F.concat(state["out"], text.substr(state["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text))
