"""Text cleaning profiles that convert raw reviews into token arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions import text as T
from reelmood.functions.accents import fold_compatible
from reelmood.functions.arrays import remove_words
from reelmood.operators.lookup import lookup_tokens
from reelmood.operators.word_forms import (
    build_lemma_table,
    lemmatise_tokens,
    stem_tokens,
)
from reelmood.runtime import stage

# Words that carry sentiment, which profiles can exempt from stop word removal.
NEGATIONS = ("not", "no", "never")
EXTRA_NEGATIONS = ("nor", "nothing", "none")
NEAR_NEGATIONS = ("hardly", "scarcely", "barely")
INTENSIFIERS = ("very", "so", "too")
SENTIMENT_WORDS = ("good", "bad", "great", "terrible")

# Stop lists up to this size are inlined in the query; larger ones use a lookup table.
INLINE_STOP_WORDS = 2_000

CleaningStep = Callable[[Column], Column]

_BREAKS_TO_SPACES = partial(T.replace_each, replacements={"<br />": " "})
_EXPAND_NEGATIONS = partial(T.replace_each, replacements=T.NEGATION_SUFFIX)
_MARKS_TO_WORDS = partial(T.replace_each, replacements=T.EMPHASIS_MARK_TOKENS)
_EXPAND_PUNCTUATION_AND_NEGATIONS = partial(
    T.replace_each, replacements=T.PUNCTUATION_TOKENS | T.NEGATION_FORMS
)
_LINK_REMOVAL_STEPS = (T.strip_html, T.remove_links, _EXPAND_NEGATIONS)
_TOKENISE_ALPHANUMERIC = partial(T.ascii_words, digits=True)


def _make_punctuation_tokeniser(punctuation: str) -> CleaningStep:
    return lambda text: T.split_on_whitespace(
        T.keep_letters_and_punctuation(text, punctuation)
    )


# Each pipeline lists its text normalisation steps, followed by the tokenisation step.
TOKENISERS: dict[str, tuple[CleaningStep, ...]] = {
    "unicode": (F.lower, T.unicode_words),
    "unicode_without_markup": (T.strip_html, F.lower, T.unicode_words),
    "line_breaks": (_BREAKS_TO_SPACES, T.ascii_words),
    "letters": (T.strip_html, T.ascii_words),
    "negation": (*_LINK_REMOVAL_STEPS, T.ascii_words),
    "marks": (T.strip_html, _MARKS_TO_WORDS, _TOKENISE_ALPHANUMERIC),
    "spelled_out": (
        T.strip_html,
        _EXPAND_PUNCTUATION_AND_NEGATIONS,
        T.remove_links,
        _TOKENISE_ALPHANUMERIC,
    ),
    "spelled_out_with_links": (
        T.strip_html,
        _EXPAND_PUNCTUATION_AND_NEGATIONS,
        _TOKENISE_ALPHANUMERIC,
    ),
    "dashes": (*_LINK_REMOVAL_STEPS, _make_punctuation_tokeniser("!?-")),
    "apostrophes": (*_LINK_REMOVAL_STEPS, _make_punctuation_tokeniser("!?.'")),
}


@dataclass(frozen=True)
class CleaningProfile:
    """Configuration of the cleaning steps, which are applied in field order.

    ``fold_accents`` takes effect just before the tokeniser splits the text.
    """

    tokeniser: str
    fold_accents: bool = False
    stem: bool = False
    lemmatise: bool = False
    stop_list: str | None = None
    keep: tuple[str, ...] = ()
    squash_repeats: bool = False
    min_length: int = 1
    final_stop_list: str | None = None

    @classmethod
    def of(cls, spec: CleaningProfile | str | Mapping) -> CleaningProfile:
        """Resolve a profile from an instance, a name in ``PROFILES`` or its serialised fields."""
        match spec:
            case str() if spec not in PROFILES:
                raise ValueError(
                    f"unknown cleaning {spec!r}; there are: {', '.join(PROFILES)}"
                )
            case str():
                return PROFILES[spec]
            case Mapping():
                return cls(**{**spec, "keep": tuple(spec["keep"])})
        return spec

    def text_steps(self) -> tuple[CleaningStep, ...]:
        """Return the column transformations that normalise and tokenise a review."""
        *normalisers, tokenise = TOKENISERS[self.tokeniser]
        return *normalisers, *([fold_compatible] if self.fold_accents else []), tokenise

    def split(self, text: Column) -> Column:
        """Tokenise ``text`` without stemming, lemmatising or filtering the tokens."""
        return _apply_steps(self.text_steps(), text)

    def with_stop_words(self) -> CleaningProfile:
        """Return a copy of this profile with stop word removal disabled."""
        return replace(self, stop_list=None, keep=(), final_stop_list=None)


RAW = CleaningProfile("unicode", stop_list="broad")
BOW = CleaningProfile("line_breaks", stop_list="basic")
LETTERS = CleaningProfile("letters", stop_list="basic")
NEGATION = CleaningProfile("negation", stop_list="basic", keep=NEGATIONS)
PHRASE = CleaningProfile(
    "negation", stop_list="basic", keep=NEGATIONS + INTENSIFIERS, min_length=2
)
FOLDED = replace(PHRASE, tokeniser="unicode_without_markup", fold_accents=True)
MARKS = CleaningProfile(
    "marks", stop_list="basic", keep=NEGATIONS + EXTRA_NEGATIONS, squash_repeats=True
)
FULL = CleaningProfile(
    "spelled_out",
    lemmatise=True,
    stop_list="basic",
    keep=NEGATIONS + EXTRA_NEGATIONS + NEAR_NEGATIONS,
    squash_repeats=True,
    min_length=3,
)
FULL_WITH_LINKS = replace(FULL, tokeniser="spelled_out_with_links")
LEMMA = CleaningProfile(
    "dashes",
    lemmatise=True,
    stop_list="basic",
    keep=NEGATIONS + INTENSIFIERS + SENTIMENT_WORDS,
)
STEM = CleaningProfile(
    "apostrophes", stem=True, lemmatise=True, stop_list="basic", keep=NEGATIONS
)

PROFILES = {
    "raw": RAW,
    "bow": BOW,
    "letters": LETTERS,
    "negation": NEGATION,
    "phrase": PHRASE,
    "folded": FOLDED,
    "marks": MARKS,
    "full": FULL,
    "lemma": LEMMA,
    "stem": STEM,
}


class Cleaner:
    """Applies cleaning profiles, lazily loading ``stop_words`` and ``noun_lexicon`` via ``read``."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self.read = read
        self._short_lists: dict[str, set[str] | None] = {}

    @staticmethod
    def tables_for(profile: CleaningProfile) -> list[str]:
        """Return the names of the lookup tables that ``profile`` depends on."""
        dependencies = {
            "stop_words": profile.stop_list or profile.final_stop_list,
            "noun_lexicon": profile.lemmatise,
        }
        return [name for name, required in dependencies.items() if required]

    def clean(
        self,
        df: DataFrame,
        profile: CleaningProfile,
        source: str = "review",
        output: str = "tokens",
    ) -> DataFrame:
        """Add the tokens of ``source``, keeping order and duplicates. Null text yields no tokens."""
        return self.clean_each(df, {output: profile}, source)

    def clean_each(
        self,
        df: DataFrame,
        profiles: Mapping[str, CleaningProfile],
        source: str = "review",
    ) -> DataFrame:
        """Add one token column per profile, computing their common leading steps only once."""
        pipelines = {
            output: profile.text_steps() for output, profile in profiles.items()
        }
        matching_steps = takewhile(
            lambda group: len(set(group)) == 1, zip(*pipelines.values())
        )
        prefix = [group[0] for group in matching_steps]
        df = df.withColumn("_text", _apply_steps(prefix, T.null_to_empty(source)))
        tokens = {
            name: _apply_steps(steps[len(prefix) :], F.col("_text"))
            for name, steps in pipelines.items()
        }
        df = df.withColumns(tokens).drop("_text")
        for phase in (self._to_base_forms, self._filter):
            for output, profile in profiles.items():
                df = phase(df, output, profile)
        return df

    def _to_base_forms(
        self, df: DataFrame, output: str, profile: CleaningProfile
    ) -> DataFrame:
        if profile.stem:
            df = stem_tokens(df, output)
        return lemmatise_tokens(df, output, self._lemmas) if profile.lemmatise else df

    def _filter(
        self, df: DataFrame, output: str, profile: CleaningProfile
    ) -> DataFrame:
        if profile.stop_list:
            df = self._drop_stop_words(df, output, profile.stop_list, profile.keep)
        if profile.squash_repeats:
            df = df.withColumn(output, F.transform(output, T.squash_repeats))
        if profile.min_length > 1:
            filtered_tokens = F.filter(
                output, lambda token: F.length(token) >= profile.min_length
            )
            df = df.withColumn(output, filtered_tokens)
        if profile.final_stop_list:
            df = self._drop_stop_words(df, output, profile.final_stop_list, ())
        return df

    @cached_property
    def _lemmas(self) -> DataFrame:
        return stage(build_lemma_table(self.read("noun_lexicon")))

    def _stop_list(self, list_name: str) -> DataFrame:
        return (
            self.read("stop_words")
            .filter(F.col("list_name") == list_name)
            .select("word")
            .dropna()
        )

    def _short_list(self, list_name: str) -> set[str] | None:
        """Return the stop list as a cached set, or None if it is too large to inline."""
        if list_name not in self._short_lists:
            rows = self._stop_list(list_name).take(INLINE_STOP_WORDS + 1)
            can_inline = len(rows) <= INLINE_STOP_WORDS
            self._short_lists[list_name] = (
                {row.word for row in rows} if can_inline else None
            )
        return self._short_lists[list_name]

    def _drop_stop_words(
        self, df: DataFrame, tokens: str, list_name: str, keep: tuple[str, ...]
    ) -> DataFrame:
        stop_words = self._short_list(list_name)
        if stop_words is not None:
            return df.withColumn(
                tokens, remove_words(tokens, stop_words.difference(keep))
            )
        stop_words_df = (
            self._stop_list(list_name).filter(~F.col("word").isin(*keep)).distinct()
        )
        flagged_df = lookup_tokens(
            df, tokens, stop_words_df.withColumn("stop", F.lit(True)), "_stops"
        )
        masked_tokens = F.zip_with(
            tokens, "_stops", lambda token, flag: F.when(flag.isNull(), token)
        )
        return flagged_df.withColumn(tokens, F.array_compact(masked_tokens)).drop(
            "_stops"
        )


def _apply_steps(steps: Iterable[CleaningStep], text: Column) -> Column:
    return reduce(lambda acc, step: step(acc), steps, text)
