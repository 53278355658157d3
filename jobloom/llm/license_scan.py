"""Which licenses a text names, by ordered signature rules.

A text becomes its lower-cased words with one space between them, so signatures
are regular expressions over plain words.  A rule is tried only where its
keyword is one of the text's words.  Where detections overlap, the one that
contains another wins, and of two that overlap in part the one whose rule comes
first; both are settled in one pass from left to right.

Beside the rules, fixed phrases are counted wherever their words stand side by
side.  Null and empty texts have no words and name nothing.  Every row is judged
alone, so repeated rows give repeated results.  All of it runs as Spark SQL
expressions; cost grows with a text's length times the rules its words call up.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

#: License names: label, a word that every match holds, pattern.
NAMES = """
apache-1.1    | apache     | apache (?:software )?licen[cs]e (?:version |v )?1 1
apache-2.0    | apache     | apache (?:software )?licen[cs]e (?:version |v )?2(?: 0)?
apache-2.0    | apache     | apache (?:version |v )?2 0(?: licen[cs]e)?
apache-2.0    | apache2    | apache2(?: 0)?(?: licen[cs]e)?
apache        | apache     | apache (?:software )?licen[cs]e
mit           | mit        | (?:the )?mit (?:expat |x11 )?licen[cs]e
x11           | x11        | x11 licen[cs]e
mit-0         | attribution | mit no attribution(?: licen[cs]e)?
isc           | isc        | (?:the )?isc licen[cs]e
bsd-2-clause  | bsd        | (?:the )?(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
bsd-3-clause  | bsd        | (?:the )?(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-4-clause  | bsd        | (?:the )?(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
0bsd          | 0bsd       | 0bsd(?: licen[cs]e)?
bsd           | bsd        | (?:the )?bsd (?:style )?licen[cs]e
gpl-2.0       | general    | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )?2(?: 0)?
gpl-3.0       | general    | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
gpl-2.0       | gpl        | (?:gnu )?gpl (?:version |v )?2(?: 0)?
gpl-2.0       | gplv2      | (?:gnu )?gplv2
gpl-3.0       | gpl        | (?:gnu )?gpl (?:version |v )?3(?: 0)?
gpl-3.0       | gplv3      | (?:gnu )?gplv3
gpl           | general    | gnu general public licen[cs]e
gpl           | gpl        | gnu gpl
lgpl-2.1      | lesser     | gnu lesser general public licen[cs]e (?:version |v )?2 1
lgpl-3.0      | lesser     | gnu lesser general public licen[cs]e (?:version |v )?3(?: 0)?
lgpl-2.1      | lgpl       | (?:gnu )?lgpl (?:version |v )?2 1
lgpl-3.0      | lgpl       | (?:gnu )?lgpl (?:version |v )?3(?: 0)?
lgpl          | lesser     | gnu lesser general public licen[cs]e
lgpl          | library    | gnu library general public licen[cs]e
lgpl          | lgpl       | (?:gnu )?lgpl
agpl-3.0      | affero     | gnu affero general public licen[cs]e(?: (?:version |v )?3(?: 0)?)?
agpl-3.0      | agpl       | (?:gnu )?agpl(?: (?:version |v )?3(?: 0)?)?
agpl-3.0      | agplv3     | (?:gnu )?agplv3
gfdl          | documentation | gnu free documentation licen[cs]e(?: version 1 [123])?
mpl-1.1       | mozilla    | mozilla public licen[cs]e (?:version |v )?1 1
mpl-2.0       | mozilla    | mozilla public licen[cs]e (?:version |v )?2(?: 0)?
mpl-2.0       | mpl        | mpl (?:version |v )?2(?: 0)?
mpl           | mozilla    | mozilla public licen[cs]e
epl-1.0       | eclipse    | eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl-2.0       | eclipse    | eclipse public licen[cs]e (?:version |v )?2(?: 0)?
epl           | eclipse    | eclipse public licen[cs]e
edl-1.0       | eclipse    | eclipse distribution licen[cs]e(?: (?:version |v )?1 0)?
eupl-1.2      | european   | european union public licen[cs]e(?: (?:version |v )?1 [12])?
eupl-1.2      | eupl       | eupl(?: (?:version |v )?1 [12])?
cddl-1.0      | distribution | common development and distribution licen[cs]e(?: (?:version |v )?1 [01])?
cddl-1.0      | cddl       | cddl(?: (?:version |v )?1 [01])?
cpl-1.0       | common     | common public licen[cs]e(?: (?:version |v )?1 0)?
cpal-1.0      | common     | common public attribution licen[cs]e(?: (?:version |v )?1 0)?
osl-3.0       | open       | open software licen[cs]e(?: (?:version |v )?3 0)?
afl-3.0       | academic   | academic free licen[cs]e(?: (?:version |v )?[23] [01])?
artistic-1.0  | artistic   | artistic licen[cs]e (?:version |v )?1(?: 0)?
artistic-2.0  | artistic   | artistic licen[cs]e (?:version |v )?2(?: 0)?
artistic      | artistic   | artistic licen[cs]e
bsl-1.0       | boost      | boost software licen[cs]e(?: (?:version |v )?1 0)?
busl-1.1      | business   | business source licen[cs]e(?: (?:version |v )?1 1)?
elastic-2.0   | elastic    | elastic licen[cs]e(?: (?:version |v )?2(?: 0)?)?
sspl-1.0      | server     | server side public licen[cs]e(?: (?:version |v )?1(?: 0)?)?
zlib          | zlib       | (?:the )?zlib(?: libpng)? licen[cs]e
libpng        | libpng     | (?:the )?libpng licen[cs]e
openssl       | openssl    | openssl licen[cs]e
python-2.0    | python     | (?:python software foundation|psf|python) licen[cs]e(?: (?:version |v )?2(?: 0)?)?
php-3.01      | php        | php licen[cs]e(?: (?:version |v )?3 01)?
ruby          | ruby       | ruby licen[cs]e
postgresql    | postgresql | postgresql licen[cs]e
ncsa          | ncsa       | (?:university of illinois )?ncsa open source licen[cs]e
unicode       | unicode    | unicode (?:data files and software )?licen[cs]e(?: (?:version |v )?3)?
upl-1.0       | universal  | universal permissive licen[cs]e(?: (?:version |v )?1 0)?
unlicense     | unlicense  | (?:the )?unlicense
wtfpl         | wtfpl      | wtfpl(?: (?:version |v )?2)?
beerware      | beerware   | beerware(?: licen[cs]e)?
beerware      | beer       | beer ware licen[cs]e
ofl-1.1       | sil        | sil open font licen[cs]e(?: (?:version |v )?1 [01])?
ms-pl         | microsoft  | microsoft public licen[cs]e
ms-rl         | microsoft  | microsoft reciprocal licen[cs]e
apsl-2.0      | apple      | apple public source licen[cs]e(?: (?:version |v )?2 0)?
ecl-2.0       | educational | educational community licen[cs]e(?: (?:version |v )?2 0)?
cecill        | cecill     | cecill(?: [bc])?(?: (?:free software )?licen[cs]e)?(?: (?:version |v )?2 [01])?
mulan-2.0     | mulan      | mulan permissive software licen[cs]e(?: (?:version |v )?[12])?
blueoak-1.0   | oak        | blue oak model licen[cs]e(?: 1 0 0)?
odbl          | odbl       | odbl(?: (?:version |v )?1 0)?
odbl          | database   | open database licen[cs]e(?: (?:version |v )?1 0)?
odc-by        | commons    | open data commons attribution licen[cs]e(?: (?:version |v )?1 0)?
pddl          | dedication | (?:open data commons )?public domain dedication and licen[cs]e
cc0-1.0       | cc0        | cc0(?: 1 0)?(?: universal)?
cc0-1.0       | zero       | creative commons zero(?: (?:version |v )?1 0)?
ogl-3.0       | government | open government licen[cs]e(?: (?:version |v )?3(?: 0)?)?
openrail      | openrail   | (?:creativeml )?openrail(?: [ms])?(?: licen[cs]e)?
llama         | llama      | llama (?:[234] (?:[123] )?)?community licen[cs]e(?: agreement)?
public-domain | domain     | (?:released|placed|dedicated) (?:in|into|to) the public domain
"""

#: Sentences that stand in the licenses themselves or in their notices.
CLAUSES = """
mit           | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
isc           | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd           | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  | endorse    | neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products
apache-2.0    | apache     | (?:www )?apache org licen[cs]es licen[cs]e 2 0
apache-2.0    | apache     | licensed under the apache licen[cs]e version 2 0 the licen[cs]e
gpl           | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl          | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e
agpl-3.0      | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl-3.0       | gnu        | gnu org licen[cs]es gpl 3 0
gpl-2.0       | gnu        | gnu org licen[cs]es old licen[cs]es gpl 2 0
mpl-2.0       | mozilla    | subject to the terms of the mozilla public licen[cs]e v 2 0
mpl-2.0       | mozilla    | mozilla org mpl 2 0
bsl-1.0       | boost      | boost org license 1 0 txt
zlib          | misrepresented | the origin of this software must not be misrepresented
unlicense     | unencumbered | this is free and unencumbered software released into the public domain
python-2.0    | psf        | psf is making python available to licensee on an as is basis
ofl-1.1       | scripts    | scripts sil org ofl
proprietary   | reserved   | all rights reserved
proprietary   | confidential | (?:proprietary and confidential|confidential and proprietary)
"""

#: Parts of the Creative Commons licenses: short and written-out form.
CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative|ative works|atives|s)?", "sa": "share ?alike"}
CC_KINDS = ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")

#: Phrases counted wherever their words stand together, and what they stand for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: How sure a rule of each kind is: an identifier, license text, a grant, a bare name.
IDENTIFIER, TEXT, GRANT, NAME, PHRASE = 1.0, 1.0, 0.9, 0.7, 0.5

RULE = "array<struct<priority:int,keyword:string,label:string,pattern:string,confidence:double>>"


def rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", 2)] for line in table.strip().splitlines()]


def signature_rules() -> list[dict]:
    """All rules in order: identifiers, license texts, grants, names."""
    names = rows(NAMES)
    for kind in CC_KINDS:
        parts, version = kind.split("-"), "(?: (?:international |unported )?(?:licen[cs]e )?(?:version |v )?[1-4] [05])?"
        names.append([f"cc-{kind}", "cc", f"cc {' '.join(parts)}{version}"])
        names.append([f"cc-{kind}", "creative", f"creative commons {' '.join(CC_PARTS[p] for p in parts)}{version}"])
        names.append([f"cc-{kind}", "creativecommons", f"creativecommons org licen[cs]es {' '.join(parts)}{version}"])
    labels = dict.fromkeys(label for label, _, _ in names)
    kinds = [(IDENTIFIER, [[x, "spdx", "spdx licen[cs]e identifier " + x.replace("-", " ").replace(".", " ")] for x in labels]),
             (TEXT, rows(CLAUSES)),
             (GRANT, [[label, word, "(?:licensed|released|distributed|published|available|provided) under (?:the )?"
                       f"(?:terms of (?:the )?)?(?:{name})"] for label, word, name in names]),
             (NAME, names)]
    found = [(confidence, *rule) for confidence, rules in kinds for rule in rules]
    return [{"priority": n, "keyword": word, "label": label, "pattern": f"(?<![^ ])(?:{pattern})(?![^ ])", "confidence": confidence}
            for n, (confidence, label, word, pattern) in enumerate(found)]


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(words: Column, rule: Column) -> Column:
    """Where one rule matches, as word positions: what stands between two
    matches says how far apart they are."""
    between = F.split(words, rule["pattern"], -1)
    matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    none = F.lit([]).cast("array<struct<start:int,back:int,priority:int,label:string,confidence:double>>")

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + spaces(pair["between"])
        end = start + spaces(pair["match"])
        found = F.struct(start.alias("start"), (-1 - end).alias("back"), rule["priority"].alias("priority"),
                         rule["label"].alias("label"), rule["confidence"].alias("confidence"))
        return F.struct(end.alias("at"), F.array_append(seen["found"], found).alias("found"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen["found"])


def settled(found: Column) -> Column:
    """Detections left after overlaps are settled.  They come by start, longest
    first, then by rule; ``back`` is the end, negated."""
    def step(kept: Column, new: Column) -> Column:
        last = F.element_at(kept, -1)
        beside = (F.size(kept) == 0) | (new["start"] >= -last["back"])
        wins = (new["back"] < last["back"]) & (new["priority"] < last["priority"])
        return (F.when(beside, F.array_append(kept, new))
                .when(wins, F.array_append(F.slice(kept, 1, F.size(kept) - 1), new)).otherwise(kept))

    kind = "array<struct<start:int,back:int,priority:int,label:string,confidence:double>>"
    return F.aggregate(F.array_sort(found), F.lit([]).cast(kind), step)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, detections, places, first_word, last_word, phrase_labels,
    labels, score`` for each row of ``docs`` (``doc_id, text``).

    ``detections`` lists start, end (both in words), label and confidence of
    what the rules found.  ``places`` counts the fixed phrases, whose smallest
    and largest start follow; ``labels`` joins both kinds.  ``score`` is the
    highest confidence.
    """
    lower = F.lower(F.coalesce("text", F.lit("")))
    words = F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    out = docs.select("doc_id", words.alias("words")).withColumn(
        "n_words", F.when(F.col("words") == "", 0).otherwise(spaces(F.col("words")) + 1).cast("long"))

    # A space on each side of every word lets phrases stand next to each other.
    out = out.withColumn("wide", F.concat(F.lit(" "), F.replace("words", F.lit(" "), F.lit("  ")), F.lit(" ")))
    wide, firsts, lasts, counts, named = F.col("wide"), [], [], [], []
    for phrase, label in phrases.items():
        term = " " + phrase.replace(" ", "  ") + " "
        at, size = F.instr(wide, term), len(phrase.split())
        counts.append(F.when(at > 0, (F.length(wide) - F.length(F.replace(wide, F.lit(term), F.lit("")))) / len(term)).otherwise(0))
        firsts.append(F.when(at > 0, spaces(F.left(wide, at - 1)) / 2))
        lasts.append(F.when(at > 0, F.col("n_words") - size - spaces(F.substring_index(wide, term, -1)) / 2))
        named.append(F.when(at > 0, F.lit(label)))
    none = F.lit(None).cast("double")
    out = out.withColumns({"places": sum(counts, F.lit(0)).cast("long"), "first_word": F.least(none, none, *firsts).cast("long"),
                           "last_word": F.greatest(none, none, *lasts).cast("long"),
                           "phrase_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*named, F.lit(None).cast("string")))))})

    rules = signature_rules()
    table = F.from_json(F.lit(json.dumps(rules)), RULE)
    keywords = F.lit(sorted({r["keyword"] for r in rules}))
    out = out.withColumn("called", F.array_intersect(keywords, F.split("words", " ")))
    called = F.filter(table, lambda rule: F.array_contains(F.col("called"), rule["keyword"]))
    found = settled(F.flatten(F.transform(called, lambda rule: detections(F.col("words"), rule))))
    out = out.withColumn("found", F.when(F.size("called") > 0, found))
    seen = F.coalesce("found", F.lit([]).cast("array<struct<start:int,back:int,priority:int,label:string,confidence:double>>"))
    return out.select(
        "doc_id", "n_words",
        F.transform(seen, lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"),
                                             d["confidence"].alias("confidence"))).alias("detections"),
        "places", "first_word", "last_word", "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.transform(seen, lambda d: d["label"]))).alias("labels"),
        F.greatest(F.when(F.col("places") > 0, PHRASE).otherwise(0.0),
                   F.coalesce(F.array_max(F.transform(seen, lambda d: d["confidence"])), F.lit(0.0))).alias("score"))
