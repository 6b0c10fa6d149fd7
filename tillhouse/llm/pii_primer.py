"""Synthetic labelled training data covering common PII formats for the PII tagger.

All names, numbers and addresses are randomly generated; no real personal data is used.
"""

import random
import re
import string
from collections.abc import Iterator

from tillhouse.llm.spans import Span

# Templates by PII type: # is a digit, ~ a number under 256, * a word and ^ a capitalized word.
_PII_TEMPLATES = {
    "email": ("*@*.com", "*.*@*.org", "*.~@*#.*.net", "*[at]*[dot]com", "*(at)*.com"),
    "ip": ("~.~.~.~",),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
    ),
    "ssn": ("###-##-####",),
    "name": ("^ ^", "^ ^", "^", "^ ^-^"),
    "address": ("~ ^ Street", "~ ^ Avenue", "~ ^ Road", "#### ^ ^ Drive", "~ ^ Lane"),
}
# Context cues that precede a name and distinguish it from other capitalized words.
_NAME_CUES = ("Mr.", "Mrs.", "Ms.", "Dr.", "My name is", "my name is", "Name:")
# Common words, including some used in the cues, so the tagger does not learn them as PII signals.
_COMMON_WORDS = "a an and at by for in is it my of on or that the to was with".split()
# Hard negatives: capitalized words, numbers and symbols that are not PII.
_NON_PII_TEMPLATES = (
    *(
        "^ ^ ^ ^",
        "the ^ ^",
        "is ^ ^",
        "the name of ^",
        "^: ^ ^",
        "^. ^. ^ ^",
        "^-^ *-*",
        "A",
        "I",
    ),
    *(
        "% %-% #.#",
        "%!! %!!",
        "* | * | ^",
        "*$$$ ^&&&",
        "'*' (^)",
        "* = *",
        "@*",
        "https://*.com",
    ),
    *(
        "version #",
        "^ #.#",
        "#.##.#",
        "####-##-##",
        "##-##-####",
        "##/##/####",
        "##:##",
        "~-~",
    ),
    *(
        "####-####",
        "~",
        "####",
        "(####)",
        "#### ####",
        "######",
        "#,###",
        "$~.##",
        "~ ^ ^",
    ),
)


def generate_labelled_lines(repeats: int = 60) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``repeats`` labelled examples per PII format, embedded in random non-PII text."""
    rng = random.Random(0)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(1, rng.choice((10, 100, 256)))),
        "*": random_word,
        "^": lambda: random_word().capitalize(),
        "%": lambda: random_word().upper(),
    }

    def render(template: str) -> str:
        return re.sub(r"[#~*^%]", lambda match: generators[match[0]](), template)

    def random_separator() -> str:
        return rng.choices(("", ",", ".", ";"), (12, 3, 4, 1))[0] + " "

    def random_text(max_parts: int) -> str:
        text = ""
        for _ in range(rng.randint(0, max_parts)):
            noise = "".join(rng.choices(string.printable.strip(), k=rng.randint(2, 12)))
            choices = (
                random_word(),
                rng.choice(_COMMON_WORDS),
                render(rng.choice(_NON_PII_TEMPLATES)),
                noise,
            )
            part = rng.choices(choices, (10, 6, 4, 1))[0]
            part = part[0].upper() + part[1:] if text.endswith(". ") else part
            text += (part + random_separator()) * (8 if rng.random() < 0.03 else 1)
        return text

    for _ in range(repeats):
        for kind, templates in _PII_TEMPLATES.items():
            cued_templates = [(f"{cue} ", rng.choice(templates)) for cue in _NAME_CUES]
            for cue, template in (
                cued_templates
                if kind == "name"
                else (("", template) for template in templates)
            ):
                prefix = random_text(6) + cue
                value = render(template)
                span = Span(kind, len(prefix), len(prefix + value))
                yield f"{prefix}{value}{random_separator()}{random_text(6)}\n{render('^')} {random_text(8)}", [
                    span
                ]
        yield " ".join(rng.choices(_COMMON_WORDS, k=2) * 15).title(), []
