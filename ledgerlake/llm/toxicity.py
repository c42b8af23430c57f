"""Toxic documents, found by a lexicon learned from labels, misspellings included.

The terms sit in a trie.  A Levenshtein automaton runs over it: a state holds
every place in the trie that the letters so far can mean with few enough
errors.  States are built when first needed and then reused, so most words end
after two or three steps.  Digits and signs inside a word count as wrong letters.

What a hit is worth is measured on the labelled documents: for each term, for
hits whose surroundings show a quotation or a report about someone else's words,
and for each word close to a term, since some of these are ordinary words.  A
misspelling that no labelled document holds counts as much as its term, less for
terms that have many ordinary words around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import training_sample
from ledgerlake.llm.simhash import fingerprint, spanning_links
from ledgerlake.llm.storage import free_name

WORD = re.compile(r"[^\W\d_]+")
# Words joined by one or two digits or signs; more are more errors than any term allows.
JOINED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:(?:[^\w\s]|[\d_]){1,2}[^\W\d_]++)+")
# Words that announce someone else's words, in the languages of the corpus.
REPORTING = {"called", "said", "says", "wrote", "quote", "quoted", "word", "term", "insult", "slur",
             "sagte", "schrieb", "wort", "dit", "mot", "dijo", "palabra"}
# Someone who is spoken to: "I said you ..." is no report.
ADDRESSED = {"you", "your", "u", "du", "dich", "dein", "ihr", "euch", "tu", "toi", "vous", "tú", "te", "usted", "vosotros"}
OPEN_QUOTE = re.compile(r'[“„«‘][^"“”„«»‘’\n]*$')
CLOSE_QUOTE = re.compile(r'^[^"“”„«»‘’\n]*["”“»’]')
CONTEXT = 80  # characters on each side of a hit
EVIDENCE = 14.0  # log-likelihood ratio of a term; random words pass it about once in a million
SHRINK = 4.0  # documents' worth of prior belief in each measured share
# Ordinary words close to a term that don't yet speak against its misspellings: more texts hold more rare words.
NEIGHBOURS = 2.0
TEXTS_PER_NEIGHBOUR = 2000
# What a worker keeps at most of the words and automaton states met so far; beyond that it starts afresh.
KEPT_WORDS = 100_000
KEPT_STATES = 20_000


def allowed_errors(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Levenshtein automata of all terms at once, built state by state as words ask for them."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.errors = [0]  # the most that any term below a node allows
        for term in terms:
            node, most = 0, allowed_errors(term)
            self.errors[0] = max(self.errors[0], most)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.errors.append(0)
                node = self.children[node][c]
                self.errors[node] = max(self.errors[node], most)
            self.term[node] = term
        self.letters = {c for children in self.children for c in children}
        self.numbers: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """The number of a state: nodes with the fewest errors to reach each. Skipped letters are added."""
        todo = list(places)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                e = places[node] + 1
                if e <= self.errors[child] and e < places.get(child, 99):
                    places[child] = e
                    todo.append(child)
        key = frozenset(places.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.places)
            self.places.append(key)
            self.steps.append({})
            ends = [(e, self.term[n]) for n, e in key if self.term[n] and e <= allowed_errors(self.term[n])]
            self.accepts.append((min(ends)[1], min(ends)[0]) if ends else None)
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}
        for node, e in self.places[state]:
            moves = [(child, e + (c != letter)) for c, child in self.children[node].items()]
            for to, errors in [*moves, (node, e + 1)]:
                if errors <= self.errors[to] and errors < places.get(to, 99):
                    places[to] = errors
        self.steps[state][letter] = found = self._state(places) if places else -1
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and the number of errors, or None."""
        state = self.start
        for c in word:
            c = c if c in self.letters else ""
            state = self.steps[state].get(c) if c in self.steps[state] else self._step(state, c)
            if state < 0:
                return None
        return self.accepts[state]


def marked_words(text: str) -> Iterator[tuple[int, int]]:
    """Spans that may be one word with one or two digits or signs inside."""
    for joined in JOINED.finditer(text):
        parts = [m.span() for m in WORD.finditer(text, *joined.span())]
        for i in range(1, len(parts)):
            yield parts[i - 1][0], parts[i][1]
            if i > 1 and parts[i - 1][0] - parts[i - 2][1] == parts[i][0] - parts[i - 1][1] == 1:
                yield parts[i - 2][0], parts[i][1]


def quoted(text: str, begin: int, end: int) -> bool:
    """Whether the words around a hit show a quotation rather than an attack.

    Straight quote marks look alike at both ends: an odd number of them before
    the hit, on its line, leaves a quotation open.
    """
    before, after = text[max(0, begin - CONTEXT):begin], text[end:end + CONTEXT]
    is_open = text.count('"', text.rfind("\n", 0, begin) + 1, begin) % 2 or OPEN_QUOTE.search(before)
    if is_open and CLOSE_QUOTE.search(after):
        return True
    words = [w.lower() for w in WORD.findall(before)[-3:]]
    reports = [i for i, w in enumerate(words) if w in REPORTING]
    return bool(reports) and not ADDRESSED.intersection(words[reports[-1]:])


@dataclass
class ToxicityModel:
    """What was learned: the share of toxic documents among those with each kind of hit."""

    prior: float
    terms: dict[str, float]
    misspelled: dict[str, float] = field(default_factory=dict)  # by term
    quotation: float = 0.3  # weight of a quoted hit against a plain one
    near: dict[str, float] = field(default_factory=dict)  # by word, for words close to a term that were measured

    def __post_init__(self):
        self.automaton = LexiconAutomaton(sorted(self.terms))
        self.seen: dict[str, tuple[str, int] | None] = {}

    def __reduce__(self):
        return ToxicityModel, (self.prior, self.terms, self.misspelled, self.quotation, self.near)

    def hits(self, text: str) -> list[tuple[str, str, int, bool]]:
        """Each distinct word that matches, with its term, the errors and whether it is only ever quoted."""
        if len(self.seen) > KEPT_WORDS:
            self.seen.clear()
        if len(self.automaton.places) > KEPT_STATES:
            self.automaton = LexiconAutomaton(sorted(self.terms))
        seen, found, text = self.seen, {}, text.lower()
        marked = list(marked_words(text))
        for word in {*WORD.findall(text), *(text[begin:end] for begin, end in marked)}:
            if word not in seen:
                seen[word] = self.automaton.match(word)
            if seen[word]:
                found[word] = seen[word]
        if not found:
            return []
        plain = {w: False for w in found}
        for begin, end in [*(m.span() for m in WORD.finditer(text)), *marked]:
            word = text[begin:end]
            if word in found and not plain[word]:
                plain[word] = not quoted(text, begin, end)
        return [(w, *found[w], not plain[w]) for w in found]

    def weight(self, word: str, term: str, errors: int) -> float:
        """The chance that a text with this word, not quoted, is toxic.

        Ordinary words around a term say nothing about words with digits or signs inside.
        """
        if errors and word in self.near:
            return self.near[word]
        return self.misspelled.get(term, 0.0) if errors and WORD.fullmatch(word) else self.terms[term]

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic, from its strongest hit.

        Many weak hits don't add up: a long text has some by accident.  Without
        hits, it is the share of toxic documents that have none.
        """
        return max([self.prior, *(self.weight(word, term, errors) * (self.quotation if is_quoted else 1.0)
                                  for word, term, errors, is_quoted in self.hits(text or ""))])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a batch each word occurs."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label > 0].update(set(WORD.findall(text.lower())))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string())] + [pa.array([c[w] for w in words], pa.int64()) for c in counts],
            ["word", "clean", "toxic"])


def _surroundings(terms: set[str]):
    """Per text and term, the words on both sides of its first occurrence."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words = ["", *WORD.findall(text.lower()), ""]
                first: dict[str, str] = {}
                for i, word in enumerate(words):
                    if word in terms and word not in first:
                        first[word] = f"{words[i - 1]} {words[i + 1]}"
                found += first.items()
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)],
                                             ["word", "around"])

    return pairs


def _one_of_each(sample: DataFrame) -> DataFrame:
    """The sample without near copies, which would make every word of a copied text look like a term."""
    simhash = F.udf(lambda text: f"{fingerprint(text, 4):016x}", "string")
    rows = sample.select("doc_id", simhash("text")).collect()  # as many as the sample's bound
    values = np.array([int(r[1], 16) for r in rows], dtype=np.uint64)
    copies = {int(i) for _, near in spanning_links(values, 6) for i in near}
    kept = [(r[0],) for i, r in enumerate(rows) if i not in copies]
    ids = sample.sparkSession.createDataFrame(kept, "_kept long")
    return sample.join(F.broadcast(ids), sample["doc_id"] == ids["_kept"], "left_semi")


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn terms and weights from at most ``max_rows`` documents with a ``toxic`` label.

    A term must occur in toxic documents far more often than chance allows,
    and in varied surroundings: the words of a passage that documents copy from
    each other always have the same neighbours.
    Without labels, or without terms, every document gets the same score.
    """
    sample = _one_of_each(training_sample(docs, labels, "toxic", max_rows)).select("text", "label")
    total, toxic = sample.agg(F.count("*"), F.sum(F.col("label"))).first()
    prior = ((toxic or 0) + 0.1) / (total + 1)
    share = (F.col("toxic") + 1e-9) / (F.col("toxic") + F.col("clean") + 2e-9)
    surprise = (F.col("toxic") * F.log(share / prior)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - prior))).otherwise(0.0))
    words = (sample.mapInArrow(_word_counts, "word string, clean long, toxic long")
             .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((share >= 0.8) & (surprise >= EVIDENCE) & (F.length("word") >= 3)).collect())
    varied = {r["word"]: r["n"] for r in sample.where("label = 1").mapInArrow(
        _surroundings({r["word"] for r in words}), "word string, around string")
        .groupBy("word").agg(F.countDistinct("around").alias("n")).collect()}
    words = [r for r in words if varied.get(r["word"], 0) >= 0.7 * r["toxic"]]
    model = ToxicityModel(prior, {r["word"]: (r["toxic"] + SHRINK * prior) / (r["toxic"] + r["clean"] + SHRINK)
                                  for r in words})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hits = model.hits(text)
                plain = any(not errors for _, _, errors, _ in hits)
                counts.update((w, t, errors > 0, q, int(label > 0)) for w, t, errors, q in hits if not (errors and plain))
                counts[("", "", False, False, int(label > 0))] += not hits
        yield pa.RecordBatch.from_pydict({
            "word": [k[0] for k in counts], "term": [k[1] for k in counts], "misspelled": [k[2] for k in counts],
            "quoted": [k[3] for k in counts], "label": pa.array([k[4] for k in counts], pa.int32()),
            "n": pa.array(counts.values(), pa.int64())})

    no_hits, quotations = [0, 0], [0, 0]  # clean and toxic documents
    near: dict[tuple[str, str], list[int]] = {}
    for word, term, misspelled, is_quoted, label, n in sample.mapInArrow(
            measure, "word string, term string, misspelled boolean, quoted boolean, label int, n long").collect():
        if misspelled:
            near.setdefault((word, term), [0, 0])[label] += n
        elif not term:
            no_hits[label] += n
        elif is_quoted:
            quotations[label] += n
    share_of = lambda clean, toxic, prior: (toxic + SHRINK * prior) / (toxic + clean + SHRINK)
    # Each word close to a term counts once here, so that a single common one says nothing about the others.
    letters = [(term, clean > toxic) for (word, term), (clean, toxic) in near.items() if WORD.fullmatch(word)]
    ordinary = Counter(term for term, is_ordinary in letters if is_ordinary)
    telling = Counter(term for term, is_ordinary in letters if not is_ordinary)
    patience = NEIGHBOURS + (total or 0) / TEXTS_PER_NEIGHBOUR
    misspelled = {t: (telling[t] + patience * own) / (telling[t] + ordinary[t] + patience) for t, own in model.terms.items()}
    learned = ToxicityModel(share_of(*no_hits, 0.0), model.terms, misspelled, share_of(*quotations, 0.3))
    learned.near = {word: share_of(*counts, learned.weight(word, term, 1)) for (word, term), counts in near.items()}
    return learned


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``; null and empty texts get the score of a text without hits."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score(docs["text"].cast("string")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, at_least: float = 0.5) -> DataFrame:
    """The documents that score below ``at_least``, with their own columns."""
    score = free_name(docs, "_toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < at_least).select(docs.columns)
