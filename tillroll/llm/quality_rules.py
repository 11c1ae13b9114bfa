"""Quality filtering by weak supervision.

Each rule looks at one statistic of a text and votes good, votes bad or
abstains.  No rule is trusted outright: expectation-maximisation over all
documents' votes estimates how often each rule is right about good and about
bad documents, and a document's posterior probability of being good decides,
so that one failed rule does not throw out a text that the others vouch for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import in_slices, windows, word_hashes

STATISTICS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_lines": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_distinct_words": "bigint",
    "n_upper": "bigint",
    "n_marks": "bigint",
    "n_ended_lines": "bigint",
}


def _repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words inside runs of ``size`` words that the text has twice or more, the first included."""
    if len(words) <= size:
        return 0
    _, which, counts = np.unique(windows(words, size), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    # Overlapping runs share words: each run adds what the next one does not cover.
    return int(np.minimum(np.diff(starts), size).sum() + size)


def text_statistics(texts: pa.Array) -> dict[str, pa.Array]:
    """The columns of ``STATISTICS`` for a column of texts; null counts as empty."""
    texts = pc.fill_null(texts, "")
    words, offsets = word_hashes(texts)
    spans = list(zip(offsets[:-1], offsets[1:], strict=True))

    lines = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), np.asarray(pc.list_value_length(lines)))
    flat = lines.flatten()
    filled = np.asarray(pc.match_substring_regex(flat, r"[^\t-\r ]"))
    codes = np.asarray(flat.dictionary_encode().indices)
    repeated = pd.DataFrame({"owner": owner, "line": codes})[filled].duplicated().to_numpy()
    ended = np.asarray(pc.match_substring_regex(flat, r"[.!?:;\"')\]][\t-\r ]*$"))[filled]

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(owner[filled], weights=mask, minlength=len(texts)).astype(np.int64)

    white = np.asarray(pc.count_substring_regex(texts, r"[\t-\r ]"))
    return {
        "n_words": pa.array(np.diff(offsets)),
        "word_chars": pa.array(np.asarray(pc.utf8_length(texts)).astype(np.int64) - white),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").cast(pa.int64()),
        "n_lines": pa.array(per_text(np.ones(int(filled.sum())))),
        "n_dup_lines": pa.array(per_text(repeated)),
        "n_repeat_words": pa.array([_repeated_words(words[a:b]) for a, b in spans], pa.int64()),
        "n_distinct_words": pa.array([len(np.unique(words[a:b])) for a, b in spans], pa.int64()),
        "n_upper": pc.count_substring_regex(texts, r"\p{Lu}").cast(pa.int64()),
        "n_marks": pc.count_substring(texts, "!").cast(pa.int64()),
        "n_ended_lines": pa.array(per_text(ended)),
    }


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on and, if ``good`` is given, good up to there; else it abstains.

    A null ``value``, from a text too short to tell, abstains too.
    """

    name: str
    value: Column
    bad: float
    good: float | None = None

    def vote(self) -> Column:
        """1 for good, 2 for bad, 0 for no opinion."""
        vote = F.when(self.value >= self.bad, 2)
        return (vote if self.good is None else vote.when(self.value <= self.good, 1)).otherwise(0)


def _share(part: str, whole: str, least: int = 1) -> Column:
    """``part`` per ``whole``; null where ``whole`` is under ``least``, too little to tell."""
    return F.when(F.col(whole) >= least, F.col(part) / F.col(whole))


def default_rules() -> list[Rule]:
    """The rules in use.

    Only signs of ordinary prose vote good; being free of one particular
    fault says little.
    """
    return [
        Rule("symbols", _share("n_symbols", "n_words"), 0.15, good=0.02),
        Rule("unfinished_lines", 1 - _share("n_ended_lines", "n_lines", 2), 0.5, good=0.1),
        Rule("few_distinct_words", 1 - _share("n_distinct_words", "n_words", 50), 0.75, good=0.5),
        Rule("capitals", _share("n_upper", "word_chars", 50), 0.35),
        Rule("exclamations", _share("n_marks", "n_words", 10), 0.3),
        Rule("repeated_lines", _share("n_dup_lines", "n_lines", 3), 0.3),
        Rule("repeated_words", _share("n_repeat_words", "n_words", 10), 0.15),
        Rule("long_words", _share("word_chars", "n_words", 10), 9.0),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule, when it votes, votes bad on good and on bad ones."""

    prior: float
    bad_on_good: tuple[float, ...]
    bad_on_bad: tuple[float, ...]

    def posterior(self, votes: tuple[int, ...]) -> float:
        """Probability that a document with these votes is good; abstentions do not count."""
        odds = math.log(self.prior / (1 - self.prior))
        for vote, on_good, on_bad in zip(votes, self.bad_on_good, self.bad_on_bad, strict=True):
            if vote == 1:
                odds += math.log((1 - on_good) / (1 - on_bad))
            elif vote == 2:
                odds += math.log(on_good / on_bad)
        return 1 / (1 + math.exp(min(500.0, -odds)))


#: What is assumed before any vote is seen; this weighs as much as the votes of so many times all documents.
START_PRIOR, START_ON_GOOD, START_ON_BAD, START_WEIGHT = 0.8, 0.02, 0.5, 1.0


def fit_votes(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over how many documents cast each pattern of votes.

    The starting values keep their weight throughout.  Without it, a fault that
    only one rule sees would count as that rule's error, as no other rule
    agrees with it.  A rule that votes bad more often on good documents
    than on bad ones loses its say, so the classes cannot trade places.
    """
    rules, total = len(next(iter(patterns), ())), sum(patterns.values())
    model = VoteModel(START_PRIOR, (START_ON_GOOD,) * rules, (START_ON_BAD,) * rules)
    pull = max(1.0, START_WEIGHT * total)
    for _ in range(rounds if total else 0):
        good = {votes: n * model.posterior(votes) for votes, n in patterns.items()}
        bad = {votes: n - good[votes] for votes, n in patterns.items()}

        def share_bad(weights: dict[tuple[int, ...], float], rule: int, start: float) -> float:
            against = sum(w for votes, w in weights.items() if votes[rule] == 2)
            cast = sum(w for votes, w in weights.items() if votes[rule])
            return (against + pull * start) / (cast + pull)

        on_good = [share_bad(good, rule, START_ON_GOOD) for rule in range(rules)]
        on_bad = [max(share_bad(bad, rule, START_ON_BAD), on_good[rule]) for rule in range(rules)]
        prior = (sum(good.values()) + pull * START_PRIOR) / (total + pull)
        settled = abs(prior - model.prior) < 1e-9
        model = VoteModel(prior, tuple(on_good), tuple(on_bad))
        if settled:
            break
    return model


def statistics_of(text: Column) -> Column:
    """:func:`text_statistics` of a column, as a struct."""

    def measure(part: pa.Array) -> pa.Array:
        found = text_statistics(part)
        return pa.StructArray.from_arrays(list(found.values()), names=list(found))

    def measure_all(texts: pa.Array) -> pa.Array:
        return in_slices(measure, texts)

    measured = F.arrow_udf(measure_all, ", ".join(f"{name} {kind}" for name, kind in STATISTICS.items()))
    # Spark would measure the texts again for a filter on the result if it could move that filter below.
    return measured.asNondeterministic()(text)


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the columns of ``STATISTICS``, one row per document, over whole texts."""
    return docs.select(F.col(key).alias("doc_id"), statistics_of(F.col(text)).alias("found")).select("doc_id", "found.*")


def _votes(rules: list[Rule]) -> Column:
    """All votes of a document as one number, base 3."""
    total = F.lit(0)
    for place, rule in enumerate(rules):
        total = total + rule.vote() * 3**place
    return total.cast("int")


def judge_quality(measured: DataFrame, rules: list[Rule] | None = None, least: float = 0.5) -> DataFrame:
    """Adds ``quality`` (the posterior), ``base_failed`` and ``kept`` to measured texts.

    ``measured`` holds the columns of ``STATISTICS``.  Texts under ten words,
    and those with more than a fifth of their words in repeated runs, fail
    outright; the others are kept from ``least`` on.  The driver receives only
    the count of each pattern of votes: at most 3 to the number of rules.
    """
    rules = default_rules() if rules is None else rules
    if len(rules) > 9:
        raise ValueError("at most nine rules: vote patterns are counted on the driver")
    cast = measured.withColumn("votes", _votes(rules))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = cast.groupBy("votes").count().collect()
    patterns = {row["votes"]: tuple(row["votes"] // 3**r % 3 for r in range(len(rules))) for row in counts}
    model = fit_votes({patterns[row["votes"]]: row["count"] for row in counts})
    scores = cast.sparkSession.createDataFrame(
        [(number, model.posterior(votes)) for number, votes in patterns.items()], "votes int, quality double"
    )
    return (
        cast.join(F.broadcast(scores), "votes")
        .drop("votes")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least))
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    measured = docs.select(F.struct("*").alias("row"), statistics_of(F.col(text)).alias("found"))
    return judge_quality(measured.select("row", "found.*")).where("kept").select("row.*")
