"""Credentials in texts, with false findings removed by a random forest.

Long words with digits are candidates. A forest trained on labelled findings judges
each by its length, character transitions, dictionary coverage, path signs and
neighbouring words. The trained trees are written as one column expression, so that
texts are searched and masked in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.words import bounded_sample
from quotelab.session import cut_lineage

#: Shorter strings aren't candidates.
LEAST_LENGTH = 12
CANDIDATE = rf"[A-Za-z0-9+/_.@-]{{{LEAST_LENGTH},}}"
#: Words that announce a credential.
CUES = r"(?i)(token|secret|passw(or)?d|passwd|api_?key|access_?key|private_?key|auth|bearer|credential)"
#: Frequent parts of identifiers, addresses and file names that aren't secret.
DICTIONARY = (
    "example test sample dummy default index image static asset script style module config "
    "version release build branch commit message document report article section chapter table "
    "figure customer account number order invoice product user admin server client host mail "
    "http https www com org net html php json xml pdf jpg png data file path name type value"
).split()
#: Findings of each label taken for training, about.
SAMPLE = 20_000
TREES = 15
DEPTH = 5
#: The share of trees that must call a candidate a secret.
THRESHOLD = 0.5
MASK = "[secret]"


def findings(text: Column) -> Column:
    """An array with a struct for each candidate: ``word`` (its place, from 0),
    ``candidate``, ``before`` and ``after``. A null text has none.

    A word can hold several candidates, as in addresses, assignments and JSON without
    spaces. ``before`` is the two words ahead and what the word begins with, or for later
    candidates of a word, all from the long run before. ``after`` is all up to the end of
    the next long run of the word, or for the last one the next word.
    """

    def of_words(words: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: (F.length(F.get(words, i)) >= LEAST_LENGTH)
            & F.get(words, i).rlike("[0-9]")
            & F.get(words, i).rlike(CANDIDATE),
        )
        parts = F.transform(
            places,
            lambda i: F.struct(
                i.alias("word"),
                F.regexp_extract_all(F.get(words, i), F.lit(CANDIDATE), F.lit(0)).alias("runs"),
                F.split(F.get(words, i), CANDIDATE).alias("gaps"),  # one more than runs
                F.concat_ws(
                    " ",
                    F.get(words, F.greatest(i - 2, F.lit(-1))),
                    F.get(words, F.greatest(i - 1, F.lit(-1))),
                    F.lit(""),
                ).alias("ahead"),
                F.coalesce(F.get(words, i + 1), F.lit("")).alias("next"),
            ),
        )
        return F.flatten(F.transform(parts, of_word))

    def of_word(part: Column) -> Column:
        with_digits = F.filter(
            F.sequence(F.lit(0), F.size(part.runs) - 1), lambda k: F.get(part.runs, k).rlike("[0-9]")
        )
        return F.transform(
            with_digits,
            lambda k: F.struct(
                part.word.alias("word"),
                F.get(part.runs, k).alias("candidate"),
                F.concat(
                    F.when(k == 0, part.ahead).otherwise(F.get(part.runs, k - 1)), F.get(part.gaps, k)
                ).alias("before"),
                F.coalesce(
                    F.concat(F.get(part.gaps, k + 1), F.get(part.runs, k + 1)), part.next
                ).alias("after"),
            ),
        )

    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.element_at(F.transform(F.array(words), of_words), 1)


def features(finding: Column) -> Column:
    """The numbers by which the forest judges a finding, an array of doubles."""
    text, before = finding.candidate, finding.before
    length = F.length(text)
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    known = F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    values = [
        length,
        F.regexp_count(text, F.lit(changes)) / length,
        F.regexp_count(text, F.lit("[0-9]")) / length,
        F.size(F.array_distinct(F.split(text, ""))) / length,
        1 - F.length(known) / length,
        F.regexp_count(text, F.lit(r"[/.@]")),
        before.rlike(CUES).cast("int"),
        before.rlike(r"""[=:]\s*["']?$""").cast("int"),
        finding.after.rlike(CUES).cast("int"),
        text.rlike("^[A-Z]+[A-Z0-9]+$").cast("int"),
    ]
    return F.array(*[v.cast("double") for v in values])


def label_by_form(finding: Column) -> Column:
    """1 for findings that are secrets by their form or assignment, 0 for those that are
    addresses, plain numbers or hosts, null where neither is sure.

    It labels findings for training where people haven't.
    """
    text, assigned = finding.candidate, finding.before.rlike(CUES.replace("(?i)", "(?i)(^|\\W)") + r"""\s*[=:]\s*["']?$""")
    return (
        F.when(text.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$"), 1)
        .when(text.rlike(r"^[0-9.-]+$|@|\.[a-z]{2,4}$"), 0)
        .when(assigned & text.rlike("[A-Za-z]"), 1)
    )


#: Maps the array of a finding's features to the share of trees that vote for a secret.
Forest = Callable[[Column], Column]


def train_forest(labelled: DataFrame) -> Forest:
    """Train on ``finding`` (a struct as in :func:`findings`) and ``label`` (0 or 1).

    With one class only, that class is always the answer.
    """
    rows = cut_lineage(
        labelled.where("label in (0, 1)")
        .select(array_to_vector(features(F.col("finding"))).alias("features"), F.col("label").cast("double"))
        .coalesce(1)
        .sortWithinPartitions(F.col("features").cast("string"), "label")
    )
    present = [r.label for r in rows.select("label").distinct().collect()]
    if len(present) < 2:
        return lambda x: F.lit(float(present == [1.0]))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=4).fit(rows)
    trees = [t.toDebugString.splitlines()[1:] for t in forest.trees]
    return lambda x: sum((_condition(iter(t), x) for t in trees), F.lit(0.0)) / len(trees)


def _condition(lines: Iterator[str], x: Column) -> Column:
    """The next node of a tree's printed form as a condition on the features."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _condition(lines, x)
    next(lines)  # the line that says Else
    return F.when(x[int(feature)] <= float(bound), below).otherwise(_condition(lines, x))


def learn(docs: DataFrame, text: str = "text") -> Forest:
    """A forest trained on a bounded sample of each label among the findings of all
    documents, labelled by :func:`label_by_form`, so that rare credentials are learned too."""
    found = docs.select(F.explode(findings(F.col(text))).alias("finding"))
    return train_forest(
        bounded_sample(found.withColumn("label", label_by_form(F.col("finding"))), SAMPLE, "label")
    )


def judged(text: Column, forest: Forest) -> Column:
    """The findings of a text, each with ``score`` (0 to 1) from the forest."""
    scored = F.transform(findings(text), lambda f: F.struct(f.alias("finding"), features(f).alias("x")))
    return F.transform(scored, lambda s: s.finding.withField("score", forest(s.x)))


def find_secrets(docs: DataFrame, forest: Forest, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id``, ``word`` (its place among the words, from 0),
    ``candidate``, ``score`` and ``secret`` (whether most trees call it one).

    Null and empty texts have no candidates; repeated documents give repeated rows.
    """
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.explode(judged(F.col(text), forest)).alias("found")
    ).select(
        "doc_id",
        "found.word",
        "found.candidate",
        "found.score",
        (F.col("found.score") > THRESHOLD).alias("secret"),
    )


def mask_secrets(text: Column, forest: Forest) -> Column:
    """The text with every secret replaced by ``[secret]`` where it stands; all else, also
    words that hold or begin with the same characters, stays as it is."""

    def masked(parts: Column) -> Column:
        """Parts are the text's long runs, what stands between them, and what was judged."""
        # the findings are the runs with digits, in order
        digits = F.filter(
            F.sequence(F.lit(0), F.size(parts.runs) - 1), lambda i: F.get(parts.runs, i).rlike("[0-9]")
        )
        secret = F.transform(
            F.filter(F.arrays_zip(digits.alias("run"), parts.scores.alias("score")), lambda f: f.score > THRESHOLD),
            lambda f: f.run,
        )
        shown = F.transform(
            parts.runs, lambda run, i: F.when(F.array_contains(secret, i), F.lit(MASK)).otherwise(run)
        )
        pairs = F.zip_with(parts.gaps, shown, lambda gap, run: F.concat(gap, F.coalesce(run, F.lit(""))))
        return F.array_join(pairs, "")

    def of_scores(scores: Column) -> Column:
        parts = F.struct(
            F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("runs"),
            F.split(text, CANDIDATE).alias("gaps"),  # one more than runs
            scores.alias("scores"),
        )
        changed = F.element_at(F.transform(F.array(parts), masked), 1)
        return F.when(F.exists(scores, lambda s: s > THRESHOLD), changed).otherwise(text)

    scores = F.transform(judged(text, forest), lambda f: f.score)
    return F.element_at(F.transform(F.array(scores), of_scores), 1)
