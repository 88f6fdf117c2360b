"""Licences found by matching texts against templates with marked-up wording.

A template is plain wording with two kinds of markup: `<<optional>>...<<end>>` may be left
out, and `<<any:N>>` stands for up to N words of any text, such as a name or a year.  Each
template compiles into an automaton over words.  It accepts a place in a text if all
mandatory words follow there exactly; letter case, punctuation and line breaks don't count.
Templates of licences hold their whole mandatory wording, so a text with a term added, left
out or changed is not taken for the licence.  Shorter ones find notices that name a licence.

Null texts have no words.  A word that belongs to several places counts once in the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.words import NO_LETTERS, Splitter

#: Label and phrase of the notices that are searched for as they stand.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]

#: Label, name and version of the GNU licences that notices name.
GNU_VERSIONS = [
    ("gpl-1", "gnu general public license", "1"),
    ("gpl-2", "gnu general public license", "2"),
    ("gpl-3", "gnu general public license", "3"),
    ("lgpl-2", "gnu library general public license", "2"),
    ("lgpl-2", "gnu lesser general public license", "2 of the license"),
    ("lgpl-2.1", "gnu lesser general public license", "2.1"),
    ("lgpl-3", "gnu lesser general public license", "3"),
]

#: The notice that files under a GNU licence begin with; its last two paragraphs are often left out.
GNU_NOTICE = (
    "<<optional>>this <<any:5>> is free software; you can redistribute it and/or modify it <<end>>under the terms of the {name} as published by the free software foundation"
    "<<optional>>; either<<end>> version {version}<<optional>> of the license<<end>><<optional>>, or (at your option) any later version<<end>>"
    "<<optional>>. this <<any:5>> is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. see the {name} for more details<<end>>"
    "<<optional>>. you should have received a copy of the {name} along with this <<any:5>>; if not, <<optional>>see https://www.gnu.org/licenses<<end>><<optional>>see http://www.gnu.org/licenses<<end>><<optional>>write to the free software foundation, inc., <<any:16>><<end>><<end>>"
)

MIT = (
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"software\"), to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so, subject to the following conditions: "
    "the above copyright notice and this permission notice <<optional>>(including the next paragraph) <<end>>shall be included in all copies or substantial portions of the software. "
    "the software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. "
    "in no event shall <<any:20>> be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software."
)

ISC = (
    "permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    "the software is provided \"as is\" and <<any:20>> {disclaims} all warranties with regard to this software including all implied warranties of merchantability and fitness. "
    "in no event shall <<any:20>> be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of this software."
)

#: With two, three or four clauses.
BSD = (
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "<<any:2>> redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "<<any:2>> redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    "<<optional>><<any:2>> all advertising materials mentioning features or use of this software must display the following acknowledgement: this product includes software developed by <<any:30>><<end>>"
    "<<optional>><<any:2>> neither the name <<any:20>> may be used to endorse or promote products derived from this software without specific prior written permission. <<end>>"
    "this software is provided by <<any:20>> \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. "
    "in no event shall <<any:20>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

APACHE_NOTICE = (
    "<<optional>>licensed <<end>>under the apache license, version 2.0 (the \"license\"); you may not use this file except in compliance with the license. you may obtain a copy of the license at <<any:12>> "
    "unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an \"as is\" basis, without warranties or conditions of any kind, either express or implied. "
    "see the license for the specific language governing permissions and limitations under the license."
)

#: Whole licences, up to the advice on how to apply them; each file is named after its label.
WHOLE_TEXTS = [(label, files(__package__).joinpath("license_texts", f"{label}.txt").read_text("utf-8")) for label in ("gpl-2", "gpl-3", "lgpl-2.1", "lgpl-3", "apache-2", "mpl-2")]

#: Label and template of licence notices and texts.
TEMPLATES = [
    ("gpl-3", "<<optional>>this <<any:3>> is <<end>>licensed under the gnu general public license<<optional>>, version<<end>> 3"),
    ("gpl-3", "gnu general public license v3"),
    ("gpl-3", "under the terms of the gnu general public license<<optional>>, version<<end>> 3"),
    ("gpl-2", "under the <<optional>>terms of the <<end>>gnu general public license<<optional>>, version<<end>> 2"),
    ("lgpl-3", "gnu lesser general public license<<optional>>, version<<end>> 3"),
    *[(label, GNU_NOTICE.format(name=name, version=version)) for label, name, version in GNU_VERSIONS],
    ("cc-by-sa", "licensed under <<optional>>a <<end>>creative commons attribution sharealike 4.0"),
    ("cc-by-sa", "licensed under <<optional>>a <<end>>cc by-sa 4.0"),
    ("mpl-2", "mozilla public license<<optional>>, version<<end>><<optional>>, v.<<end>> 2.0"),
    ("mit", MIT),
    ("isc", ISC.format(disclaims="disclaims")),
    ("isc", ISC.format(disclaims="disclaim")),
    ("bsd", BSD),
    ("apache-2", APACHE_NOTICE),
    *WHOLE_TEXTS,
]

MARKUP = re.compile(r"<<(optional|end|any:\d+)>>")


class TemplateAutomaton:
    """States of all templates, one after the other.

    `arcs` leads from a state by a word to others, `any_word` by any word, and `skips`
    without one; `accepts` has the label of each final state.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.arcs: list[dict[bytes, int]] = []
        self.any_word: list[int | None] = []
        self.skips: list[list[int]] = []
        self.accepts: dict[int, int] = {}
        split = Splitter(NO_LETTERS, fold_case=True).words
        starts: list[int] = []
        for number, (_, template) in enumerate(templates):
            at, opened = self._state(), []
            starts.append(at)
            for i, part in enumerate(MARKUP.split(template)):
                if i % 2 == 0:
                    for word in split(part.encode()):
                        after = self._state()
                        self.arcs[at][word] = after
                        at = after
                elif part == "optional":
                    opened.append(at)
                elif part == "end":
                    after = self._state()
                    self.skips[at].append(after)
                    self.skips[opened.pop()].append(after)
                    at = after
                else:
                    last = [at]
                    for _ in range(int(part.removeprefix("any:"))):
                        after = self._state()
                        self.any_word[last[-1]] = after
                        last.append(after)
                    at = self._state()
                    for state in last:
                        self.skips[state].append(at)
            self.accepts[at] = number
        self.starts = self._reached(starts)
        #: Words that can begin a place.
        self.first = {word for state in self.starts for word in self.arcs[state]}

    def _state(self) -> int:
        self.arcs.append({})
        self.any_word.append(None)
        self.skips.append([])
        return len(self.arcs) - 1

    def _reached(self, states: Iterable[int]) -> set[int]:
        seen, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in seen:
                seen.add(state)
                waiting += self.skips[state]
        return seen

    def accepted(self, words: list[bytes], at: int) -> dict[int, int]:
        """The templates accepted from a word on, each with the end of its longest match."""
        states, found = self.starts, {}
        while states and at < len(words):
            following = [self.arcs[s][words[at]] for s in states if words[at] in self.arcs[s]]
            following += [self.any_word[s] for s in states if self.any_word[s] is not None]
            states = self._reached(following)
            at += 1
            found |= {self.accepts[s]: at for s in states if s in self.accepts}
        return found


FOUND = "doc_id long, n_words long, places array<struct<label: string, phrase: boolean, first_word: long, end: long>>"


def license_places(docs: DataFrame, phrases=tuple(PHRASES), templates=tuple(TEMPLATES)) -> DataFrame:
    """doc_id, n_words and all places of phrases and templates, for every document."""
    phrases, templates = list(phrases), list(templates)
    labels = [label for label, _ in phrases + templates]

    def scan(batches):
        automaton, split = TemplateAutomaton(phrases + templates), Splitter(NO_LETTERS, fold_case=True).words
        first = automaton.first
        kinds = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, places = [], []
            for text in batch.column("text"):
                words = split(text.as_buffer().to_pybytes() if text.is_valid else b"")
                starts = [i for i, word in enumerate(words) if word in first]
                places.append([{"label": labels[t], "phrase": t < len(phrases), "first_word": i, "end": end} for i in starts for t, end in sorted(automaton.accepted(words, i).items())])
                sizes.append(len(words))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "places": pa.array(places, kinds)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, FOUND)


def license_scan(spark, sf_dir: str) -> DataFrame:
    """Licences named or quoted in each document; the score is the share of words in notices."""
    found = license_places(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("places", lambda p: p["phrase"])
    firsts = F.transform(base, lambda p: p["first_word"])
    joined = lambda places: F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    covered = F.aggregate(
        F.array_sort("places", lambda a, b: (a["first_word"] - b["first_word"]).cast("int")),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, p: F.struct((s["n"] + F.greatest(p["end"] - F.greatest(p["first_word"], s["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], p["end"]).alias("end")),
        lambda s: s["n"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("places")).alias("labels"), F.coalesce(covered / F.nullif("n_words", F.lit(0)), F.lit(0.0)).alias("score"))
