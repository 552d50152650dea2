"""Finds the licences that texts name, with ordered signature rules in Spark SQL functions.

Every licence has a name pattern, and every form of words in which texts name a licence (a grant, a
notice, a tag) turns it into a rule. A text is first reduced to lower-case words with single blanks.
Most texts mention no licence at all and stop there; the others are matched only against rules whose
keyword they contain. Where detections overlap, one that lies inside another is dropped, and of two
over the same words the rule of the stronger form wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that always count, wherever they stand, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence name patterns over lower-case words, each with a word that must be present.
LICENSE_NAMES = [
    ("0bsd", "bsd", "(?:bsd zero clause|0bsd|zero clause bsd)"),
    ("afl-3.0", "academic", "academic free(?: license)?(?: version| v)? ?3 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl(?: version)? ?v? ?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apsl-2.0", "apple", "apple public source(?: license)?(?: version)? 2 0"),
    ("artistic-2.0", "artistic", "artistic(?: license)?(?: version)? 2 0"),
    ("artistic-1.0", "artistic", "artistic(?: license)?(?: version)? 1 0"),
    ("beerware", "beer", "beer ?ware"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("bsl-1.0", "boost", "boost(?: software)?(?: license)?(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source(?: license)?(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "nd", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "sa", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "nc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "nd", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "sa", "cc by sa(?: [1-4] 0)?"),
    ("cc-by", "cc", "cc by(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv[a-z]*"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv[a-z]*"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("cddl-1.0", "distribution", "common development and distribution(?: license)?(?: 1 0)?"),
    ("cecill-2.1", "cecill", "cecill(?: 2 1)?"),
    ("cpl-1.0", "common", "common public(?: license)?(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational", "educational community(?: license)?(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", "eclipse public(?: license)?(?: version| v)? ?1 0"),
    ("epl-2.0", "eclipse", "eclipse public(?: license)?(?: version| v)? ?2 0"),
    ("epl", "eclipse", "eclipse public(?: license)?"),
    ("epl-1.0", "epl", "epl(?: version)? ?v? ?1(?: 0)?"),
    ("epl-2.0", "epl", "epl(?: version)? ?v? ?2(?: 0)?"),
    ("epl", "epl", "epl"),
    ("eupl-1.2", "european", "european union public(?: licen[cs]e)?(?: version| v)?(?: ?1 2)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license(?: version 1 [1-3])?"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public license"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? ?v? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? ?v? ?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v? ?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v? ?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v? ?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public license(?: version| v)?(?: ?2 0)?"),
    ("lppl-1.3c", "latex", "latex project public(?: license)?(?: version)?(?: 1 3c?)?"),
    ("mit-0", "mit", "mit (?:no attribution|0)"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public(?: license)?(?: version| v)? ?2 0"),
    ("mpl", "mozilla", "mozilla public(?: license)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? ?v? ?1 1"),
    ("mpl-2.0", "mpl", "mpl(?: version)? ?v? ?2(?: 0)?"),
    ("mpl", "mpl", "mpl"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)?"),
    ("odbl-1.0", "database", "open database(?: license)?(?: version| v)?(?: ?1 0)?"),
    ("ofl-1.1", "font", "(?:sil )?open font(?: license)?(?: version)?(?: 1 1)?"),
    ("openssl", "openssl", "openssl"),
    ("osl-3.0", "software", "open software(?: license)?(?: version| v)?(?: ?3 0)?"),
    ("php-3.01", "php", "php(?: license)?(?: version)? 3 0?1?"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2.0", "python", "python software foundation(?: license)?(?: version 2)?"),
    ("sspl-1.0", "server", "server side public(?: license)?(?: version| v)?(?: ?1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal", "universal permissive(?: license)?(?: version| v)?(?: ?1 0)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl-2.1", "zope", "zope public(?: license)?(?: version)?(?: 2 [01])?"),
]

# Forms of words around a name, strongest first, with how surely they state a licence.
FORMS = [
    ("(?:re)?(?:licensed|released|distributed|published|available|provided) under (?:the )?"
     "(?:terms of )?(?:the )?{name}(?: licen[cs]e)?", 1.0),
    ("spdx license identifier {name}", 0.95),
    ("(?:subject to|governed by|covered by) the {name}(?: licen[cs]e)?", 0.8),
    ("see the {name}(?: licen[cs]e)?", 0.8),
    ("{name} licen[cs]e", 0.6),
]

# Labels of licences named like other things: "see the PostgreSQL manual" names no licence, so
# after "see the" these need the word licence or a version.
AMBIGUOUS = {"bsd", "bsl-1.0", "busl-1.1", "cpl-1.0", "ecl-2.0", "epl", "eupl-1.2", "isc", "mit",
             "ms-pl", "ms-rl", "ncsa", "odbl-1.0", "ofl-1.1", "openssl", "osl-3.0", "postgresql",
             "psf-2.0", "sspl-1.0", "upl-1.0", "zlib"}


def mention_pattern() -> str:
    """Matches every text that a rule can match: what each form has before its name, or after it."""
    parts = [f" {phrase} " for phrase in BASE_PHRASES]
    for form, _ in FORMS:
        before, after = form.split("{name}")
        parts.append(f" {before}" if before else f"{after} ")
    return "|".join(parts)


def _form_pattern(form: str, label: str, name: str) -> str:
    if form.startswith("see ") and label in AMBIGUOUS:
        form = form.replace("(?: licen[cs]e)?", "(?: licen[cs]e| [0-9]+ [0-9]+)")
    return f" {form.format(name=name)}(?= )"


def _rules() -> Column:
    """All rules as one constant array, ordered by priority."""
    rules = [(True, label, f" {phrase.split()[0]} ", f" {phrase}(?= )", 0, 0.6)
             for phrase, label in BASE_PHRASES.items()]
    rules += [(False, label, keyword, _form_pattern(form, label, name), priority, strength)
              for priority, (form, strength) in enumerate(FORMS)
              for label, keyword, name in LICENSE_NAMES]
    fields = ("base", "label", "keyword", "pattern", "priority", "strength")
    return F.from_json(F.lit(json.dumps([dict(zip(fields, rule)) for rule in rules])),
                       "array<struct<base: boolean, label: string, keyword: string, "
                       "pattern: string, priority: int, strength: double>>")


def _spaces(text: str) -> str:
    return f"length({text}) - length(replace({text}, ' ', ''))"


def detect_licenses(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` (doc_id, text), once per detection or once with a null label.

    Columns: row (a number per input row), doc_id, n_words, base, label, first_word and end_word
    (words from 0, end excluded), strength and kept (false where a larger detection holds this
    one). Words are runs of letters, digits and signs beyond ASCII. A null text counts as empty.
    """
    blanks = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(F.lit(" "), F.lower(F.regexp_replace(F.coalesce("text", F.lit("")), blanks, " ")),
                 F.lit(" ")).alias("padded")).select(
        "row", "doc_id", F.regexp_replace("padded", "^ +| +$", " ").alias("words"))
    asked = F.when(F.col("words").rlike(mention_pattern()),
                   F.filter(_rules(), lambda r: F.contains(F.col("words"), r["keyword"])))
    matched = texts.select(
        "row", "doc_id", "words", F.expr(f"greatest({_spaces('words')} - 1, 0)").cast("long")
        .alias("n_words"), F.explode_outer(asked).alias("rule")).select(
        "row", "doc_id", "n_words", "rule",
        F.expr("regexp_extract_all(words, rule.pattern, 0)").alias("hits"),
        F.expr("split(words, rule.pattern, -1)").alias("gaps"))
    sizes = F.expr(f"transform(hits, (h, i) -> struct({_spaces('gaps[i]')} as gap, "
                   f"{_spaces('h')} as size))")
    found = matched.select("row", "doc_id", "n_words", "rule.base", "rule.label", "rule.priority",
                           "rule.strength", "rule.pattern", F.posexplode_outer(sizes)
                           .alias("place", "hit"))
    along = Window.partitionBy("row", "pattern").orderBy("place")
    placed = (found.repartition("row")
              .withColumn("end_word", F.sum(F.col("hit.gap") + F.col("hit.size")).over(along))
              .withColumn("first_word", F.col("end_word") - F.col("hit.size")))
    larger_first = (Window.partitionBy("row", "base")
                    .orderBy("first_word", F.desc("end_word"), "priority", "label", "pattern")
                    .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.coalesce(F.max("end_word").over(larger_first) >= F.col("end_word"), F.lit(False))
    return placed.select(
        "row", "doc_id", "n_words", "base", F.when(F.col("end_word").isNotNull(), F.col("label"))
        .alias("label"), "first_word", "end_word", "strength",
        (F.col("base") | ~inside).alias("kept"))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its number of words, the places of base phrases, and all labels.

    score is how surely the clearest statement names a licence, 0 without any.
    """
    base = F.col("base") & F.col("label").isNotNull()
    kept = F.col("kept") & F.col("label").isNotNull()

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return detect_licenses(docs).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(kept).alias("labels"),
        F.coalesce(F.max(F.when(kept, F.col("strength"))), F.lit(0.0)).alias("score")).drop("row")
