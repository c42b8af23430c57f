"""Finding credentials in texts, by pattern and by how hard a value is to guess.

Well-known shapes are found by patterns.  Beyond these, a value that stands
where a credential would is judged by its guess cost: the cheapest way to cut
it into words, dates, repeats, keyboard walks and stretches that only brute
force finds.  ``changeme2024`` is cheap, so it is a placeholder; ``x9$Lq!vR2m``
is not.  The words are common passwords, everyday words, and the most frequent
words of the documents at hand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log10

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored, with_row_numbers

# Kind, pattern, and the group whose length must reach the minimum.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Runs of hexadecimal digits are maximal, so short ones need not be matched at all.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["guess"]

# A name for a credential, a sign of assignment, and a value in quotes or up to the next blank.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|auth|login)["']?"""
                     r"""\x20*(?:[:=]|\x20is\x20)\x20*(?:"([^"\n]{8,})"|'([^'\n]{8,})'|([^\s"'<>]{8,}))""",
                     re.IGNORECASE | re.ASCII)
COMMON_WORDS = """password passwort secret token admin administrator root user guest test demo example sample default
changeme change your here none null true false login welcome letmein master access server database mysql postgres
private public key api value string hello world love dragon monkey football baseball sunshine princess shadow summer
winter spring autumn monday friday company office home local host temp enter insert replace placeholder redacted
hidden removed unknown required optional bearer basic config environment variable""".split()
EVERYDAY_WORDS = """the of and to in a is that for it as was with be by on not he his but at are this have from or had an
they which one you were all her she there would their we him been has when who will no more if out so said what up its
about into than them can only other time new some could these two may first then do any like my now over such our man
me even most made after also did many off before must well back through years where much way down should because each
just those people how too little state good very make world still see men work long get between both life being under
never day same another know while last might us great old year come since against go came right used take three few
house use place during without again around however small found thing think went say part once general high upon every
don does got left number until always away something fact though less public put almost hand enough far took head yet
better set told nothing night end why called find going look asked later knew next open close click continue sign
please follow link page button account email name phone send sent again forgot reset change remember easy write read
keep safe needed need try wrong correct valid invalid expired missing available service online website form field first
second person someone anyone everyone t s ll re ve d m i http https www com org net html
der die das und ist nicht ein eine mit von auf für den dem des sie ich wir ihr wird werden bitte hier weiter oder auch
le la les des une est pas pour dans sur vous nous avec votre cliquez ici que qui par
el los las una es no para en con por su usted aquí haga clic como más""".split()
# From the last to the first, so that a word listed twice keeps its better rank.
RANK = {word: rank for rank, word in reversed([*enumerate(COMMON_WORDS + EVERYDAY_WORDS, 1)])}
WORD = re.compile(r"[^\W\d_]+")
LONGEST_PART = 26
EVERYDAY = 500  # ranks up to this one make up a third of any running text, but not of a passphrase
LEET = str.maketrans("013457@$!", "oieastasi")
WALKS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop",
         "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn"]
WALKS += [walk[::-1] for walk in WALKS]
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
LONGEST_DATE = 10
MIN_COST = 8.0  # a hundred million guesses


def _alphabet(c: str) -> int:
    return 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100


def guess_cost(value: str, enough: float = float("inf"), ranks: dict[str, int] = RANK) -> float:
    """The logarithm to base 10 of the guesses that the cheapest segmentation needs.

    Once no segmentation of the whole value can cost less than ``enough``, the
    rest is not looked at and the least possible cost is returned.
    """
    lower = value.lower()
    plain = lower.translate(LEET)
    if len(plain) != len(value):  # a few capitals have longer lower-case forms
        lower = plain = value
    cost = [0.0] + [float("inf")] * len(value)
    run = 1
    for end in range(1, len(value) + 1):
        cost[end] = cost[end - 1] + log10(_alphabet(value[end - 1]))
        run = run + 1 if end > 1 and value[end - 1] == value[end - 2] else 1
        if run >= 3:
            cost[end] = min(cost[end], cost[end - run] + log10(_alphabet(value[end - 1]) * run))
        # Within a long repeat, nothing else is found.
        for start in range(max(0, end - LONGEST_PART), end - 2) if run <= LONGEST_PART else ():
            part, size = lower[start:end], end - start
            found = None
            if rank := ranks.get(part) or ranks.get(plain[start:end]):
                changed = value[start:end] != plain[start:end]  # capitals or digits for letters
                found = log10(rank + 1) + log10(8) * changed
            elif size <= LONGEST_DATE and DATE.fullmatch(part):
                found = log10(200 * (365 if size > 4 else 1))
            elif any(part in walk for walk in WALKS):
                found = log10(20 * len(WALKS) * size)
            if found is not None:
                cost[end] = min(cost[end], cost[start] + found)
        # Every segmentation passes through one of these ends, and further parts only add to its cost.
        if (least := min(cost[end - run], *cost[max(0, end - LONGEST_PART):end + 1])) >= enough:
            return least
    return cost[-1]


def is_secret(value: str, ranks: dict[str, int] = RANK) -> bool:
    """Whether a value is costly to guess.  In running text and links, known words count for nothing."""
    link = "://" in value
    parts = re.split(r"[\s/.:?&=_-]+" if link else r"\s+", value)
    if len(parts) > 1:
        words = [re.split("['’-]", part.strip(".,;:!?()…").lower()) for part in parts]
        if link or 3 * sum(ranks.get(w[0], EVERYDAY + 1) <= EVERYDAY for w in words) >= len(words):
            value = "".join(part for part, ws in zip(parts, words) if not all(w in ranks for w in ws))
    return guess_cost(value, MIN_COST, ranks) >= MIN_COST


def find_secrets(text: str | None, ranks: dict[str, int] = RANK) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind; a null text has none.

    A ``guess`` span covers a value that no pattern covers in full and that is
    costly to guess, given the ranks of known words.
    """
    text = text or ""
    spans = [(kind, *m.span()) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    known = list(spans)
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if not any(a <= start and end <= b for _, a, b in known) and is_secret(text[start:end], ranks):
            spans.append(("guess", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, in parts of bounded size."""
    counts: Counter = Counter()
    as_batch = lambda: pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column(0).to_pylist():
            # A secret that many documents share must not become a word.
            words = set(WORD.findall(CONTEXT.sub(" ", text or "").lower()))
            counts.update(w for w in words if 3 <= len(w) <= LONGEST_PART)
            if len(counts) > 200_000:
                yield as_batch()
                counts.clear()
    yield as_batch()


def word_ranks(docs: DataFrame, max_words: int = 50_000) -> dict[str, int]:
    """Ranks of the built-in words and of the ``max_words`` words that most documents hold, three at least.

    The words are numbered in order of their frequency before any reach the
    driver, so it receives no more than ``max_words`` however large the input.
    """
    counts = (docs.select(docs["text"].cast("string")).mapInArrow(_word_counts, "word string, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n >= 3"))
    numbered = with_row_numbers(stored(counts.select((-F.col("n")).alias("order"), "word"), "word-counts"),
                                ["order", "word"], "rank")
    rows = numbered.where(F.col("rank") < max_words).select("word", "rank").collect()
    ranks = {r["word"]: len(COMMON_WORDS) + 1 + r["rank"] for r in rows}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANK.items()}


def scan_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end) in ``column``, empty where there are none.

    A column of that name is replaced.  A null text has no spans, and repeated
    rows come out as often as they occur.  The documents are read once before,
    to learn their 50,000 most frequent words; rarer words are priced like
    random letters, so a passphrase of rare words counts as a secret.
    """
    ranks = word_ranks(docs)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, ranks)] for t in texts])

    return docs.withColumn(column, scan(docs["text"].cast("string")))
