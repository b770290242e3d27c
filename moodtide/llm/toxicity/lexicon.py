"""Score texts by matching weighted terms with an Aho-Corasick automaton."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import Column

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import map_text
from moodtide.llm.toxicity.folding import fold_text, skeleton, matches_term

THRESHOLD = 0.7
STEM_MARK = "*"
# Added to each text's word count to limit the impact of a single term in a very short text.
LENGTH_PRIOR = 50

# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)


@dataclass(frozen=True)
class ToxicLexicon:
    """A weighted lexicon of whole words, phrases and prefixes (marked with a trailing `*`).

    A text's *density* is the total weight of all term occurrences divided by its smoothed word
    count. Matches inside one of the `exceptions` are ignored. The score increases with density from
    0 towards 1, and equals `THRESHOLD` when the density equals `cutoff`.
    """

    weights: Mapping[str, float]
    cutoff: float = 0.01
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def score(self, text: ColumnOrName) -> Column:
        """Compute each text's toxicity score. Null, empty and non-matching texts score 0.

        Rows are processed independently, without a shuffle.
        """
        return map_text(self.score_text, "double", text)

    def score_text(self, text: str) -> float:
        term_counts, n_words = self.match(text)
        weight = sum(self.weights[term] * count for term, count in term_counts.items())
        odds = (
            weight
            / (n_words + LENGTH_PRIOR)
            / self.cutoff
            * THRESHOLD
            / (1 - THRESHOLD)
        )
        return odds / (1 + odds)

    def match(self, text: str) -> tuple[Counter[str], int]:
        """Return the frequency of each matched term and the text's word count."""
        folded = fold_text(text)
        n_words = folded.count(" ") - 1
        if not len(self._automaton):
            return Counter(), n_words
        matches = []
        exception_mask = bytearray(len(folded))
        for end_index, entries in self._automaton.iter(skeleton(folded)):
            for pattern, term in entries:
                span = slice(end_index + 1 - len(pattern), end_index + 1)
                if not matches_term(folded[span], pattern):
                    continue
                if term is None:
                    exception_mask[span] = b"\1" * len(pattern)
                else:
                    matches.append((term, span))
        return (
            Counter(term for term, span in matches if not all(exception_mask[span])),
            n_words,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping skeletons to (folded pattern, term) pairs, with None for exceptions."""
        patterns = [(fold_text(phrase), None) for phrase in self.exceptions] + [
            (
                (
                    fold_text(term).rstrip()
                    if term.endswith(STEM_MARK)
                    else fold_text(term)
                ),
                term,
            )
            for term in self.weights
        ]
        entries_by_skeleton = defaultdict(list)
        for pattern, term in patterns:
            if pattern.strip():
                entries_by_skeleton[skeleton(pattern)].append((pattern, term))
        automaton = ahocorasick.Automaton()
        for key, entries in entries_by_skeleton.items():
            automaton.add_word(key, entries)
        automaton.make_automaton()
        return automaton
