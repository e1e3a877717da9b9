"""Synthetic texts containing labelled PII spans and hard negatives that resemble PII."""

from __future__ import annotations

import re
import string

from tallyhouse.llm.identifiers import holds_card, holds_ip, holds_number
from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.tagger import Span

# Number formats, where # is a placeholder for a digit.
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0### ### ####",
    "0## #### ####",
    "0# ## ## ## ##",
    "+# (###) ###-####",
    "+## ## #### ####",
    "+###########",
)
_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_IDENTIFIER_FORMATS = (
    "###-##-####",
    "DE## #### #### #### #### ##",
    "ES######################",
)
_NON_PII_NUMBER_FORMATS = (
    "#|##|###|####|#####|######|########|#.#|#.##|##.#|#.#.#|v#.##.#|#.######|##%|$##.##|#,###"
    "|##,###,###|# ### ###|####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|##-##|(####)"
    "|[#]|## ## ##|####-##-## ##:##:##|#, #, ##"
).split("|")

_TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs")
_STREET_SUFFIXES = ("Street", "Avenue", "Road")
_DOMAIN_SUFFIXES = ("com", "org", "net", "de", "fr", "co.uk")
# Plain and obfuscated forms of the "@" and dots in an email address.
_EMAIL_SEPARATORS = (
    ("@", "."),
    ("@", "."),
    (" [at] ", " [dot] "),
    ("(at)", "."),
    ("[at]", "[dot]"),
)

# A check that every value of a PII kind passes. Prevents a small network from tagging plain words.
SPAN_VALIDATORS = {
    "email": re.compile(r"@|[(\[]at[)\]]").search,
    "name": re.compile(f"(?:{'|'.join(map(re.escape, _TITLES))}) ").match,
    "address": re.compile(r"\d+ ").match,
    "ip": holds_ip,
    "card": holds_card,
    "phone": holds_number,
    "id": holds_number,
}


def generate_labelled_spans(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` short texts, each paired with its PII spans."""
    generator = _PiiTextGenerator(seed)
    return [generator.example() for _ in range(count)]


class _PiiTextGenerator(ProseGenerator):
    def example(self) -> tuple[str, list[Span]]:
        text, spans = "", []
        for _ in range(self.randint(1, 5)):
            if self.chance(0.85):
                filler = (
                    self.sentences(2)
                    if self.chance(0.3)
                    else self.words(self.randint(1, 5))
                )
                text += filler + self.choice("      \n")
            prefix, suffix = self.choice(
                [("", "")] * 9 + [("", "."), ("", ","), "()", "<>", '""']
            )
            text += prefix
            if self.chance(0.55):
                kind, value = self.personal()
                spans.append(Span(kind, len(text), len(text) + len(value)))
            else:
                value = self.harmless()
            text += value + suffix + self.choice([" "] * 9 + ["\n", "\n", " | ", "!! "])
        return text.rstrip(), spans

    def personal(self) -> tuple[str, str]:
        kind = self.choice(
            ["email", "ip", "card", "phone", "phone", "id", "name", "address"]
        )
        match kind:
            case "email":
                at, dot = self.choice(_EMAIL_SEPARATORS)
                local_part = self.choice(["", ".", "_"]).join(self.labels())
                domain = ".".join([*self.labels(), self.choice(_DOMAIN_SUFFIXES)])
                return kind, local_part + at + domain.replace(".", dot)
            case "ip" if self.chance(0.35):
                return kind, ":".join(f"{self.getrandbits(16):x}" for _ in range(8))
            case "ip":
                return kind, ".".join(
                    str(self.randrange(self.choice([12, 256]))) for _ in range(4)
                )
            case "name":
                names = (self.name() for _ in range(self.choice([1, 2, 2])))
                return kind, " ".join([self.choice(_TITLES), *names])
            case "address":
                number = self.digits("#" * self.randint(1, 4))
                return kind, f"{number} {self.name()} {self.choice(_STREET_SUFFIXES)}"
            case "card":
                payload = self.digits(self.choice(_CARD_FORMATS))[:-1]
                return kind, next(
                    filter(holds_card, (payload + digit for digit in string.digits))
                )
        formats = {"phone": _PHONE_FORMATS, "id": _IDENTIFIER_FORMATS}[kind]
        return kind, self.digits(self.choice(formats))

    def harmless(self) -> str:
        number = self.digits(self.choice(_NON_PII_NUMBER_FORMATS))
        words = self.words(self.randint(2, 7))
        match self.randrange(16):
            case 0:
                return words.title()
            case 1:
                return f"{self.choice([words.title(), words.upper(), self.name()])} {number}"
            case 2:
                return f"{number} {self.choice([words.capitalize(), words.title()])}"
            case 3:
                return " ".join(
                    [self.name() + self.choice(["", ".", ","])] * self.randint(2, 8)
                )
            case 4:
                symbols = self.choice("!#$%&*") * self.randint(1, 3)
                separator = self.choice([" | ", "-", "/", f"{symbols} "])
                return separator.join(self.choice([words, words.upper()]).split())
            case 5:
                setting = f'{self.word()} = "{self.getrandbits(self.choice([32, 64, 160])):x}"'
                return self.choice([setting, setting.upper()])
            case 6:
                host = ".".join([*self.labels(), self.choice(_DOMAIN_SUFFIXES)])
                return f"{self.choice(['https://', 'www.'])}{host}/{self.word()}"
            case 7:
                return " ".join(f"{self.words(1).capitalize()}." for _ in range(4))
            case 8 | 9 | 10 | 11:
                return f"{self.near_title()}{self.choice(['.', '.', '.', ''])} {self.name()}"
        return number

    def near_title(self) -> str:
        """Generate a short word that is not a title but may differ from one by a single letter."""
        letters = list(self.choice(_TITLES).rstrip("."))
        for index in self.sample(range(len(letters) + 1), self.choice([1, 1, 2, 3])):
            letters[index : index + 1] = self.choice(
                [*string.ascii_lowercase, *"aeiouéü", "", "", ""]
            )
        word = "".join(letters).capitalize()
        return self.name() if f"{word}." in (*_TITLES, ".") else word

    def labels(self) -> list[str]:
        """Generate the segments of an email local part or a hostname."""
        words = (
            self.word().encode("ascii", "ignore").decode() or "x" for _ in range(2)
        )
        suffixes = (self.digits(self.choice(["", "", "#", "##"])) for _ in range(2))
        return [word + suffix for word, suffix in zip(words, suffixes)][
            : self.randint(1, 2)
        ]
