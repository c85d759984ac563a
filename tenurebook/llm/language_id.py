"""Language identification in two steps: first the family, then the language within it.

Each family has a linear support vector machine against all others. Within the winning family, a
machine for each pair of its languages votes, having learnt from just those two what tells them
apart (Goutte and others, "The NRC system for discriminating similar languages", 2014).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, when

from tenurebook.llm.linear import (
    LinearMachine,
    SampleLimit,
    SparseRows,
    draw_bounded_sample,
    count_char_ngrams,
    margins_to_confidence,
    fit_linear_svm,
)
from tenurebook.llm.relational import version
from tenurebook.llm.tasks import ship_package, iter_text_slices
from tenurebook.sources.workspace import ScratchTables

UNDETERMINED = "und"
ORDERS = range(1, 5)
HASH_BITS = 17
# Each machine takes half a megabyte, so a column of stray values must not pass for languages.
MAX_LANGUAGES = 300

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

Family = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """A trained identifier. It can be pickled, and its size depends only on the languages."""

    by_family: dict[Family, LinearMachine]
    by_pair: dict[tuple[str, str], LinearMachine]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Each text's ``language``, and a ``score`` from 0 to 1 for how clear both steps were."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for part in iter_text_slices(texts) if self.by_family else ():
            rows = _extract_features(texts[part])
            margins = np.array(
                [machine.margins(rows) for machine in self.by_family.values()]
            )
            for index, family in enumerate(self.by_family):
                members = np.flatnonzero(margins.argmax(axis=0) == index)
                winners, clarity = self._vote(family, rows.take(members))
                languages[part][members] = np.array(family, object)[winners]
                scores[part][members] = clarity * margins_to_confidence(
                    margins[index, members]
                )
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    def _vote(self, family: Family, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """The language that wins most duels, and its closest duel, which also breaks a tie."""
        duels = np.ones((len(family), len(family), len(rows.offsets) - 1))
        for one, other in combinations(range(len(family)), 2):
            duels[one, other] = margins_to_confidence(
                self.by_pair[family[one], family[other]].margins(rows)
            )
            duels[other, one] = 1 - duels[one, other]
        closest = duels.min(axis=1)
        winners = ((duels > 0.5).sum(axis=1) + closest).argmax(axis=0)
        return winners, closest[winners, np.arange(len(winners))]


def train_language_id(
    docs: DataFrame,
    bound: SampleLimit = SampleLimit(),
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a bounded sample. Each machine is fitted by a task.

    Rows without a language or without a letter teach nothing, and repeated ones count once. A tag
    such as ``pt-BR`` is in the family of its first part. Other columns are ignored. Without
    examples, the model finds every text undetermined.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("text", "lang").filter(col("lang").isNotNull() & _has_letter())
    labelled = docs.select(
        col("lang").alias("label"), version(), length("text").alias("chars")
    )
    with ScratchTables() as scratch:
        sample = draw_bounded_sample(labelled, docs, bound, scratch)
        labels = sample.select("label").distinct().take(MAX_LANGUAGES + 1)
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = sorted(row.label for row in labels)
        related = _group_by_family(languages, families)
        pairs = [pair for family in related for pair in combinations(family, 2)]
        contests = [(family, languages) for family in related] + [
            (p[:1], p) for p in pairs
        ]
        machines = _fit_classifiers(sample, contests) if contests else []
    return LanguageModel(
        dict(zip(related, machines)), dict(zip(pairs, machines[len(related) :]))
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows with ``lang_pred`` and its ``score`` for their whole ``text``. Nothing is shuffled.

    A text that is null or has no letter is ``und`` with score 0. Equal texts get equal results, and
    a full tie goes to the first language in the alphabet. Other columns pass through unless they
    bear one of the two names; no rows give no rows.
    """

    @arrow_udf("language string, score double")
    def language_of(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    ship_package(docs.sparkSession)
    found = language_of("text")
    return docs.withColumns(
        {
            "lang_pred": when(_has_letter(), found["language"]).otherwise(UNDETERMINED),
            "score": when(_has_letter(), found["score"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_features(texts: pa.Array) -> SparseRows:
    """Square roots of the n-gram counts, scaled so that texts of all lengths weigh the same."""
    grams = count_char_ngrams(texts, ORDERS, HASH_BITS)
    shares = grams.values / grams.spread(grams.row_sums(grams.values))
    return SparseRows(grams.offsets, grams.columns, np.sqrt(shares))


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[Family]:
    relatives = {code: tuple(codes) for codes in families.values() for code in codes}
    groups: dict[object, list[str]] = {}
    for language in languages:
        code = language.replace("_", "-").partition("-")[0].lower()
        groups.setdefault(
            relatives.get(language) or relatives.get(code, code), []
        ).append(language)
    return [tuple(group) for group in groups.values()]


def _fit_classifiers(
    sample: DataFrame, contests: list[tuple[Sequence[str], Sequence[str]]]
) -> list[LinearMachine]:
    """A machine for each contest: the languages it stands for, and all those it learns from."""

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [("version", "ascending"), ("positive", "ascending")]
        )
        texts = examples["text"].combine_chunks()
        rows = SparseRows.stacked(
            [_extract_features(texts[part]) for part in iter_text_slices(texts)]
        )
        machine = fit_linear_svm(rows, examples["positive"].to_numpy(), 1 << HASH_BITS)
        return pa.table(
            {"contest": examples["contest"][:1], "machine": [machine.to_bytes()]}
        )

    roles = [
        {"contest": number, "label": language, "positive": language in positives}
        for number, (positives, involved) in enumerate(contests)
        for language in involved
    ]
    role_table = sample.sparkSession.createDataFrame(pa.Table.from_pylist(roles))
    examples = sample.join(role_table, "label")
    fitted = (
        examples.groupBy("contest")
        .applyInArrow(fit, "contest long, machine binary")
        .collect()
    )
    return [LinearMachine.from_bytes(row.machine) for row in sorted(fitted)]
