"""License recognition by sentences.

A text is normalised with marks where sentences can end, and the sentences known
from license texts and notices become identifiers. Ordered rules then name the license of
each identifier sequence; a sequence that a rule has used is not matched again,
so that a longer license comes before a part of it. ``SPDX-License-Identifier``
lines name their licenses themselves.

Only DataFrame functions are used, row by row: no shuffle, no joins. Null and
empty texts have no sentences. Repeated rows give repeated results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifiers and the sentences of license texts and notices they stand for.
#: ``<holder>`` is a name of up to twelve words.
SENTENCES = {
    "rights-reserved": "All rights reserved.",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is-software": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "isc-grant-older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "zero-bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by <holder>.",
    "bsd-endorse-name": "The name of <holder> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse": "Neither the name of <holder> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-2-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "lgpl-21-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-21-program-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-3-library-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-21-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}

#: Licenses and the identifier sequences that state them, first match first.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "as-is-software"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-older"]),
    ("0BSD", ["zero-bsd-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("Apache-2.0", ["apache-grant"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("LGPL-2.0-or-later", ["lgpl-2-free"]),
    ("LGPL-2.1-or-later", ["lgpl-21-free"]),
    ("LGPL-2.1-or-later", ["lgpl-21-program-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-library-free"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-2.0-only", ["gpl-2-notice"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("LGPL-2.1-only", ["lgpl-21-notice"]),
    ("LGPL-3.0-only", ["lgpl-3-notice"]),
    ("AGPL-3.0-only", ["agpl-3-notice"]),
    ("MPL-2.0", ["mpl-2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["public-domain"]),
    ("LicenseRef-all-rights-reserved", ["rights-reserved"]),
]

# A sentence can end at a mark followed by white space (but for "v. 2.0" and
# colons within a line), at a line without letters and digits, such as an empty
# one or an empty comment, and at a line break before a capital. A known sentence
# may run across such places, as lines are also broken within sentences.
_SENTENCE_END = r"(?<=[.!?])\s+(?!\d)|(?<=[.:!?])\s*\n|\n[^\p{L}\p{N}\n]*(?:\n|(?=\p{Lu}))"
# Words that open comment lines; signs go with all other punctuation.
_COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|@?(?i:rem)|[Cc])(?=[ \t\r\n])"
_CUT = "\x01"
_HOLDER = "anyholder"


def _normalised(sentence: str) -> str:
    """Lower-case words and digits, one space between them."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower().replace("<holder>", _HOLDER)).strip()


_KNOWN = {_normalised(sentence): name for name, sentence in SENTENCES.items()}
# From one cut to another, after a list number or letter if there is one.
_SENTENCE = (f"(?:^|{_CUT}) ?(?:[a-z0-9] )?("
             + "|".join(x.replace(f" {_HOLDER}", "(?: [a-z0-9]+){1,12}?").replace(" ", f"[ {_CUT}]+") for x in sorted(_KNOWN, key=len, reverse=True))
             + f")(?= ?(?:{_CUT}|$))")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences, in order."""
    known = F.create_map(*(F.lit(x) for pair in _KNOWN.items() for x in pair))
    cut = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), _COMMENT_WORD, ""), _SENTENCE_END, f" {_CUT} ")
    found = F.regexp_extract_all(F.regexp_replace(F.lower(cut), f"[^a-z0-9{_CUT}]+", " "), F.lit(_SENTENCE), F.lit(1))

    def name(sentence: Column) -> Column:
        sentence = F.regexp_replace(sentence, f"[ {_CUT}]+", " ")
        for before, after in (x.split(_HOLDER) for x in _KNOWN if _HOLDER in x):
            sentence = F.regexp_replace(sentence, f"^{before}.+{after}$", f"{before}{_HOLDER}{after}")
        return known[sentence]

    return F.transform(found, name)


_SPDX_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*+\)*+"
_SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*+({_SPDX_NAME}(?:[ \t]++(?:AND|OR|WITH)[ \t]++{_SPDX_NAME})*+)"


def declared(text: Column) -> Column:
    """Licenses named in ``SPDX-License-Identifier`` lines, without exceptions
    (``WITH``). The older names of GNU licenses are given as the present ones."""
    lines = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SPDX_LINE), F.lit(1))
    names = F.split(F.regexp_replace(F.array_join(lines, " OR "), r"[()]|\.(?= |$)|\sWITH\s+\S+", ""), r"\s+(?:AND|OR)\s+")
    gnu = r"^([AL]?GPL-\d\.\d)"
    return F.transform(F.filter(names, lambda x: x != ""), lambda x: F.regexp_replace(
        F.regexp_replace(x, gnu + "$", "$1-only"), gnu + r"\+$", "$1-or-later"))


def recognise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentence_ids`` and the distinct ``licenses`` of every
    document, in the order of the rules; those declared only come last."""
    joined = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))

    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(" " + "  ".join(ids) + " ").alias("ids")) for name, ids in RULES))
    start = F.struct(joined.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"), F.array_append(state["found"], rule["license"]).alias("found")),
    ).otherwise(state), lambda state: F.array_distinct(state["found"]))
    by_rule = F.when(F.size("sentence_ids") > 0, matched).otherwise(F.array().cast("array<string>"))
    return (docs.select("doc_id", sentence_ids(F.col("text")).alias("sentence_ids"), declared(F.col("text")).alias("declared"))
            .select("doc_id", "sentence_ids", F.array_union(by_rule, "declared").alias("licenses")))
