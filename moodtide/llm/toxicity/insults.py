"""English insults used to seed the lexicon before training.

Ambiguous words and terms in other languages are learned from labelled data instead.
"""

from __future__ import annotations

# Insulting nouns, each mapped to the probability that it is used abusively.
INSULT_NOUNS = {
    "asshole": 0.9,
    "bastard": 0.7,
    "cretin": 0.9,
    "dickhead": 0.9,
    "dimwit": 0.9,
    "douchebag": 0.9,
    "dumbass": 0.9,
    "halfwit": 0.9,
    "idiot": 0.9,
    "imbecile": 0.9,
    "jackass": 0.7,
    "jerk": 0.5,
    "loser": 0.5,
    "moron": 0.9,
    "motherfucker": 0.9,
    "scumbag": 0.9,
    "wanker": 0.9,
}
# Other abusive words and phrases, weighted the same way.
INSULT_PHRASES = {
    "fuck off": 0.9,
    "fuck you": 0.9,
    "go to hell": 0.7,
    "i hope you die": 0.9,
    "idiotic": 0.7,
    "kill yourself": 0.9,
    "moronic": 0.7,
    "piece of shit": 0.9,
    "scum": 0.7,
    "son of a bitch": 0.9,
    "stupid": 0.5,
}

COMMON_INSULTS = {
    **INSULT_NOUNS,
    **{f"{noun}s": weight for noun, weight in INSULT_NOUNS.items()},
    **INSULT_PHRASES,
}
