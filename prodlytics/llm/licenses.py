"""Search for license notices in documents, with Spark SQL functions only.

Texts are compared as words in small letters without punctuation. Overlapping windows of each
text meet the templates in MinHash bands; enough bands are used that a window holding the
least accepted part of a template is retrieved with probability ``RECALL``. Every retrieved
pair is then settled exactly: the share of the template's shingles that the window contains.
The words that name a license and its version must be there in full and in order, since related
licenses differ in little else.

Before that, windows without any anchor word are passed over. The anchors are chosen so that
no accepted window can lack them all, so this changes the time taken, not the result.

Null and empty texts contain nothing. Rows that share a ``doc_id`` are reported together.
Templates with fewer words than a shingle cannot be found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.sources.tables import table_path

SHINGLE = 3
CONTAINMENT = 0.8
RECALL = 0.999

LEAST_SPAN = 16  # words; shorter templates share one pass
# Frequent in any text, so poor anchors.
FREQUENT = frozenset("a all an and any as by either for free in is it of or the this to under use version with".split())


def gnu_wordings(name: str, short: str, version: str) -> str:
    """How notices refer to one version of a GNU license."""
    published = f"GNU {name} as published by the Free Software Foundation"
    phrases = [f"{published}, either version {version}", f"{published}, version {version}", f"version {version} of the GNU {name}"]
    for known in (f"GNU {name}", f"GNU {name} ({short})", f"GNU {short}", f"the {short}", f"under {short}"):
        phrases += [f"{known} version {version}", f"{known} v{version}", f"{known} {version}"]
    phrases += [f"{verb} under {short}v{version}" for verb in ("licensed", "released", "distributed", "available")]
    phrases += [f"under the {short}v{version}", f"the GNU {short}v{version}", f"SPDX-License-Identifier: {short}-{version}"]
    return "\n".join(f"{{{p}}}" for p in phrases)


def creative_commons_wordings(parts: str, version: str) -> str:
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    full = "-".join(names[p] for p in parts.split("-"))
    return f"{{Creative Commons {full} {version}}}\n{{CC {parts} {version}}}"


# Wordings by license, one per line. Words in braces name the license.
NOTICES = {
    "All rights reserved": "{All rights reserved}",
    "MIT": "{under the MIT License}\n{under an MIT License}\n{under a MIT License}\n{under MIT License}\n{terms of the MIT License}\n"
           "{The MIT License (MIT)}\n{MIT License Copyright}\n{SPDX-License-Identifier: MIT}",
    "MIT grant": "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software "
                 "and associated documentation files",
    "ISC": "{under the ISC License}\n{terms of the ISC License}\n{ISC License Copyright}\n{SPDX-License-Identifier: ISC}\n"
           "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Apache-2.0": "{Apache License, Version 2.0}\n{Apache License 2.0}\n{Apache License v2.0}\n{Apache 2.0 License}\n"
                  "{under Apache 2.0}\n{SPDX-License-Identifier: Apache-2.0}",
    "Apache-1.1": "{Apache Software License, Version 1.1}\n{Apache License, Version 1.1}\n{SPDX-License-Identifier: Apache-1.1}",
    **{f"GPL-{v}.0": gnu_wordings("General Public License", "GPL", v) for v in "123"},
    "LGPL-2.0": gnu_wordings("Library General Public License", "LGPL", "2.0") + "\n{GNU Library General Public License as published by "
                "the Free Software Foundation, either version 2}\n{GNU Library General Public License, version 2}",
    **{f"LGPL-{v}": gnu_wordings("Lesser General Public License", "LGPL", v.removesuffix(".0")) for v in ("2.1", "3.0")},
    "AGPL-3.0": gnu_wordings("Affero General Public License", "AGPL", "3"),
    "MPL-2.0": "{Mozilla Public License, v. 2.0}\n{Mozilla Public License, Version 2.0}\n{Mozilla Public License v2.0}\n"
               "{Mozilla Public License 2.0}\n{under the MPL 2.0}\n{SPDX-License-Identifier: MPL-2.0}",
    "MPL-1.1": "{Mozilla Public License, v. 1.1}\n{Mozilla Public License, Version 1.1}\n{Mozilla Public License 1.1}\n"
               "{SPDX-License-Identifier: MPL-1.1}",
    "EPL-1.0": "{Eclipse Public License, v. 1.0}\n{Eclipse Public License v1.0}\n{Eclipse Public License, Version 1.0}\n{Eclipse Public License 1.0}",
    "EPL-2.0": "{Eclipse Public License, v. 2.0}\n{Eclipse Public License v2.0}\n{Eclipse Public License, Version 2.0}\n{Eclipse Public License 2.0}",
    "BSD": "{Redistribution and use in source and binary forms}, with or without modification, are permitted\n"
           "{under the BSD License}\n{under a BSD License}\n{under a BSD-style License}\n{terms of the BSD License}\n"
           "{BSD 2-Clause}\n{BSD 3-Clause}\n{2-clause BSD}\n{3-clause BSD}",
    **{f"CC-{parts}-{v}": creative_commons_wordings(parts, v)
       for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")},
}


def plain_words(text: str) -> list[str]:
    return re.sub(r"[^\w]+", " ", text.lower(), flags=re.ASCII).split()


def template_shingles(text: str) -> set[tuple[str, ...]]:
    words = plain_words(text)
    return {tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}


def naming_phrases(text: str) -> list[str]:
    """The parts of a template in braces, as plain words between single spaces."""
    return [f" {' '.join(plain_words(part))} " for part in re.findall(r"\{(.+?)\}", text)]


def anchor_words(templates: Iterable[str], containment: float) -> list[str]:
    """Words such that every accepted window has one of them.

    That is one word of a template's name or, without a name, enough words that any
    ``containment`` share of its shingles has one.
    """
    common = Counter(w for text in templates for w in set(plain_words(text)))
    anchors: set[str] = set()
    best_first = lambda words: sorted(words, key=lambda w: (w not in anchors, w in FREQUENT or w.isdigit(), -common[w], -len(w), w))
    for text in templates:
        if names := naming_phrases(text):
            anchors.add(best_first({w for name in names for w in name.split()})[0])
            continue
        shingles = template_shingles(text)
        for word in best_first({w for s in shingles for w in s}):
            if sum(not anchors.intersection(s) for s in shingles) < containment * len(shingles):
                break
            anchors.add(word)
    return sorted(anchors)


def shingle_hashes(words: Column) -> Column:
    """A hash for each run of ``SHINGLE`` words, in order."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*(F.element_at(words, i + j) for j in range(SHINGLE)))),
                      F.array().cast("array<bigint>"))


def min_hashes(shingles: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, i))))


def find_templates(spark: SparkSession, docs: DataFrame, templates: Mapping[str, str] = NOTICES,
                   containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``template`` and its best ``containment`` in any window of the text.

    Each line of a template is a wording of its own, and the best one counts. Words in braces
    must be found in full. ``templates`` is a short list held in the program, so it is broadcast.
    """
    wordings = [(name, line) for name, text in templates.items() for line in text.splitlines() if template_shingles(line)]
    if not wordings:
        return spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, template string, containment double")
    anchors = rf"\b(?:{'|'.join(anchor_words([text for _, text in wordings], containment))})\b"
    span_of = lambda text: max(LEAST_SPAN, 1 << (len(plain_words(text)) - 1).bit_length())
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\w\x{80}-\x{10ffff}]+"), lambda w: w != "")
    found = []
    for span in sorted({span_of(text) for _, text in wordings}):
        # Templates of up to ``span`` words lie whole in a window of twice that length.
        own = [(name, text, naming_phrases(text)) for name, text in wordings if span_of(text) == span]
        likeness = min(containment * len(template_shingles(text)) / (2 * span) for _, text, _ in own)
        n = math.ceil(math.log(1 - RECALL) / math.log(1 - likeness))
        known = (spark.createDataFrame(own, "template string, notice string, names array<string>")
                 .select("template", "names", F.array_distinct(shingle_hashes(words(F.col("notice")))).alias("needed"))
                 .select("*", F.posexplode(min_hashes(F.col("needed"), n)).alias("band", "value")))
        windows = (docs.select("doc_id", "text").filter(F.col("text").rlike(f"(?i){anchors}"))
                   .select("doc_id", words(F.col("text")).alias("words"))
                   .select("doc_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(span))).alias("at"))
                   .select("doc_id", F.slice("words", F.col("at"), 2 * span).alias("words"))
                   .select("doc_id", "words", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("window"))
                   .filter(F.col("window").rlike(anchors))
                   .select("doc_id", "window", shingle_hashes(F.col("words")).alias("shingles")))
        retrieved = (windows.select("doc_id", "window", "shingles", F.posexplode(min_hashes(F.col("shingles"), n)).alias("band", "value"))
                     .join(F.broadcast(known), ["band", "value"])
                     .filter(F.forall("names", lambda name: F.contains(F.col("window"), name))))
        share = F.size(F.array_intersect("shingles", "needed")) / F.size("needed")
        found.append(retrieved.select("doc_id", "template", share.alias("containment")).filter(F.col("containment") >= containment))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out.groupBy("doc_id", "template").agg(F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices found in each document."""
    return find_templates(spark, spark.read.parquet(table_path(data_dir, "documents")))
