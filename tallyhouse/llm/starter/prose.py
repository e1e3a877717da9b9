"""Synthetic prose that mimics the word and sentence structure of Latin-script languages."""

from __future__ import annotations

from random import Random

# Syllable components.
_ONSETS = [
    ""
] * 6 + "b c ch d dr f g h j k l m n p qu r s sch sh st t th tr v w z".split()
_VOWELS = "a a a e e e e i i o o u y ai au ea ei ie ou á ä é è í ó ö ü".split()
_CODAS = [""] * 12 + "ç d l m n n nd ng nt ñ r r s ß t x".split()
# Common stop words in English, French, German and Spanish.
_SHORT_WORDS = (
    "a and at by for in is it of on or the to with"
    " de des du en et la le les un"
    " das der die ein ist mit und von zu"
    " con del el los no por que y"
).split()


class ProseGenerator(Random):
    """A seeded generator of synthetic text."""

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def digits(self, pattern: str) -> str:
        """Replace each ``#`` in ``pattern`` with a random digit."""
        return "".join(
            self.choice("0123456789") if char == "#" else char for char in pattern
        )

    def word(self) -> str:
        syllables = [_ONSETS, _VOWELS, _CODAS] * self.choice([1, 1, 2, 2, 2, 3, 3, 5])
        return "".join(map(self.choice, syllables))

    def name(self) -> str:
        return self.word().capitalize()

    def words(self, count: int) -> str:
        """Generate ``count`` lowercase words with occasional commas."""
        short_flags = (self.chance(0.3) for _ in range(count))
        words = (
            self.choice(_SHORT_WORDS) if is_short else self.word()
            for is_short in short_flags
        )
        return " ".join(word + "," * self.chance(0.07) for word in words).rstrip(",")

    def sentences(self, count: int) -> str:
        lengths = (self.choice([1, 1, 2, 4, 6, 9, 14, 22]) for _ in range(count))
        return " ".join(
            self.words(n).capitalize() + self.choice("......!?") for n in lengths
        )
