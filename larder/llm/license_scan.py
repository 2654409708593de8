"""Licence notices in texts, found with a positional index of rare words and exact phrases.

Each licence has a template: the wording of its notice. The words of all
templates form a small index of postings (word, licence, position). Of every
text, the places of licence words are looked up there; the words that are
rarest in the corpus decide. Words of one notice agree on where the template
would begin in the text, so a posting votes for (text, licence, beginning)
with its inverse document frequency. A beginning that gathers most of the
template's weight is a notice if the text also holds one of the licence's
mandatory phrases. All work is done by Spark's own expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import stored

#: Everything but digits, letters and non-ASCII characters parts words.
PARTS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words too common to look a notice up by.
COMMON = frozenset("a and any are as by for from in is it of on or that the this to under with 0".split())


@dataclass(frozen=True)
class License:
    """Wording of a licence's notice and phrases of which a text must hold one."""

    label: str
    template: str
    phrases: tuple[str, ...]


#: Phrases that always count as a notice, each with its label.
CERTAIN = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

LICENSES = (
    License("apache-2", "licensed under the apache license version 2 0", ("apache license",)),
    License("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            ("redistribution and use in source",)),
    License("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    License("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
            ("attribution sharealike",)),
    License("gpl-3", "this work is licensed under the gnu general public license version 3",
            ("gnu general public license",)),
    License("mit", "released under the mit license", ("mit license",)),
    License("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
            ("permission is hereby granted free of charge",)),
    License("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)


def spaced(text: Column) -> Column:
    """The lower-case words of a text, each between single spaces; one space for a text without words."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), PARTS, " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which the phrase starts in a text made by ``spaced``; places may overlap."""
    gaps = F.regexp_extract_all(words, F.lit(rf"\G([\s\S]*?) (?={re.escape(phrase).replace(chr(92) + ' ', ' ')} )"), F.lit(1))
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("found"))
    found = F.aggregate(gaps, begun, lambda s, gap: F.struct(
        (s["at"] + blanks(gap) + 1).alias("at"), F.array_append(s["found"], s["at"] + blanks(gap)).alias("found")),
        lambda s: s["found"])
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<int>"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  licenses: tuple[License, ...] = LICENSES, certain: tuple[tuple[str, str], ...] = CERTAIN,
                  least: float = 0.6) -> DataFrame:
    """Licence notices of each text.

    Returns per row of ``docs``: ``id_col``, ``n_words``, ``places`` (the word
    numbers at which a phrase of ``certain`` starts, in order), ``certain``
    (labels of those phrases), ``labels`` (these and the licences whose
    template weight found at one beginning reaches ``least``; sorted) and
    ``score``, the largest such share, 1 for a certain phrase and 0 without
    any notice. Null and empty texts have no words and no labels. Rows may
    repeat and ids may be null. Weights come from the document frequencies of
    the licence words over all of ``docs``.
    """
    spark = docs.sparkSession
    postings = [(n, lic.label, word, at) for n, lic in enumerate(licenses)
                for at, word in enumerate(lic.template.split()) if word not in COMMON]
    vocabulary = sorted({word for _, _, word, _ in postings})
    phrases = sorted({p for lic in licenses for p in lic.phrases})

    words = docs.select(F.col(id_col), spaced(F.col(text_col)).alias("words"))
    listed = F.transform(F.split(F.trim("words"), " "), lambda w, at: F.struct(w.alias("word"), at.alias("at")))
    scanned = stored(words.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.greatest(blanks(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.array(*[places(F.col("words"), phrase) for phrase, _ in certain]).alias("found"),
        F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(p)) for p in phrases])).alias("phrases"),
        F.filter(listed, lambda x: x["word"].isin(vocabulary)).alias("hits")), "license-words")

    index = spark.createDataFrame(postings, "template int, label string, word string, place int")
    hits = scanned.select("row", "phrases", F.inline("hits"))
    known = scanned.agg(F.count("*").alias("total"))
    weights = (index.select("word").distinct()
               .join(hits.groupBy("word").agg(F.count_distinct("row").alias("df")), "word", "left")
               .crossJoin(known)  # one row
               .select("word", F.log1p(F.col("total") / (1 + F.coalesce("df", F.lit(0)))).alias("idf")))
    weighted = index.join(weights, "word")
    whole = weighted.groupBy("template").agg(F.sum("idf").alias("whole"))
    needs = spark.createDataFrame([(n, list(lic.phrases)) for n, lic in enumerate(licenses)],
                                  "template int, needs array<string>")
    weighted = weighted.join(whole, "template").join(needs, "template")  # as many rows as the templates have words
    notices = (hits.join(F.broadcast(weighted), "word").where(F.arrays_overlap("phrases", "needs"))
               .groupBy("row", "label", "template", (F.col("at") - F.col("place")).alias("begins"))
               .agg((F.sum("idf") / F.first("whole")).alias("share")).where(F.col("share") >= least)
               .groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))

    sure = F.array_compact(F.array(*[F.when(F.size(F.col("found")[n]) > 0, F.lit(label))
                                     for n, (_, label) in enumerate(certain)]))
    none = F.array().cast("array<string>")
    return (scanned.join(notices, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.array_sort(F.flatten("found")).alias("places"),
                    F.array_sort(F.array_distinct(sure)).alias("certain"),
                    F.array_sort(F.array_union(sure, F.coalesce("more", none))).alias("labels"),
                    F.when(F.size(sure) > 0, 1.0).otherwise(F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))).alias("score")))
