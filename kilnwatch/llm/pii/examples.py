"""Synthetic labelled data for bootstrapping the tagger. All names, numbers and words come from the templates below.

It covers only the formats and cue words listed here, so supplement it with labelled lines from your own corpus.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.llm.pii.patterns import SPANS_TYPE, is_card

# Template syntax: <kind:...> is a span and {a|b} a random choice. # is a digit, ^ an uppercase letter, ~ a word, ` a
# capitalised word, ? a digit or uppercase letter, @ a random key and ¤ a number with a valid Luhn checksum.
PII_TEMPLATES = [
    "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Madame|Monsieur|Señor|Señora} <person:{`|` `|` `|` ^. `}>",
    "{my name is|My name is|Name:|name:|Signed:|Patient:|Customer:|je m'appelle|ich heiße|me llamo} <person:` `>",
    "<address:{#|##|###|####} {`|`|` `} {Street|Road|Avenue|Lane|Drive|Boulevard}>",
    "<address:{#|##} {rue|avenue|boulevard} {`|` `}>",
    "<address:{Calle|Avenida} ` {#|##}>",
    "{|call |Tel. |phone: |fax }<local_phone:{(###) ###-####|###-###-####|###.###.####}>",
    "{call|Tel.|phone:|Phone:|Telefon|mobile} <local_phone:{###-####|0### ######|0## #### ####}>",
    "<spelled_email:{~|~.~|~##} {[at]|(at)} {~ [dot] com|~ (dot) org|~.com|~.net}>",
    "{|SSN |SSN: }<id_number:###-##-####>",
    "{passport|Passport|passport number|account number|tax number|IBAN} <id_number:{^########|#########|^^#######}>",
    "{|IBAN |IBAN: }<id_number:{^^####################|^^## #### #### #### #### ##}>",
    '{token|TOKEN|password|secret|api_key|API_KEY|key} = "<secret:@>"',
    "{Bearer|token:|password:|secret:|api_key:} <secret:@>",
    "<secret:{password|passwd|token|secret|api_key}=@>",
    "<secret:^^^^{#???????????????|???????#????????|???????????????#}>",
    "{###-####|1##.##.#.##|<local_phone:(###) ###-####>} <card_number:¤>",
    "<card_number:¤> {########|1##.##.#.##|##.1##.1##.##}",
]
NON_PII_TEMPLATES = [
    "{version|Version|release|section|page|chapter|Figure|No.} {#|##|#.#|#.##.#}",
    "{####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|##-##|###-###|(####)|(##)|[#]}",
    "{#|##|###|####|######|################|#.##|#,###|$##.##|##%|###.###.###.###}",
    "{#|##|###|####} {~|`|` `} ~",
    "{` `|` ` `|` ` ` `|^^^ ` ` `,|^^ ^^-^^ #.#|^^^ `|the ` `, ` #.#|(c) #### `}",
    "{the name|a name is|the street|the road|a call|the key|a token|the secret|a number|the phone|my account} ~",
    "{is|at|me|je|ich|my|the|of|and|de} {~|`|` `}",
    '{~|name|key} = {"~"|#|###|~}',
    "{~|page|id|hash}={~|#|###|@}",
    "{|order }{#############|################}",
    "{commit|checksum|sha256|revision} @",
    "{https://~.com/~|www.~.org|~.~|~_~|~-~|(~)|[~]|~##}",
]

_FUNCTION_WORDS = ["is", "my", "at", "the", "of", "and", "me", "je", "de", "ich"]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "?": f"{string.ascii_uppercase}2345",
}


def starter_examples(
    spark: SparkSession, n_lines: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text`` and ``spans`` rows containing both PII and non-PII lookalikes."""
    rng = random.Random(seed)
    rows = [
        _generate_labelled_line(rng) if i % 4 else (_generate_hard_negative(rng), [])
        for i in range(n_lines)
    ]
    return spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")


def _generate_hard_negative(rng: random.Random) -> str:
    """Generate headings, one-word sentences or repeated words that resemble part of a name or address."""
    function_word = rng.choice(_FUNCTION_WORDS)
    repeat_templates = [
        function_word,
        function_word.capitalize(),
        f"{{`|`.|{function_word.capitalize()}.}}",
    ]
    template = rng.choice(
        [
            "`",
            "`.",
            "`,",
            "{`|`.|`.|^.|~.|~}",
            "{`.|^.|~.}",
            "~.~",
            "{#|##|####}",
            *repeat_templates,
        ]
    )
    words = [_fill_template(rng, template) for _ in range(rng.randint(2, 14))]
    return " ".join(
        [_generate_prose(rng, "") for _ in range(rng.randint(0, 2))]
        + words
        + [_generate_prose(rng, "")]
    )


def _generate_labelled_line(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    noise = rng.choice(["", "", "", "", "", "", "!!", "***", "%", "&", " |"])
    parts = [_generate_prose(rng, noise) for _ in range(rng.randint(0, 9))]
    for templates in (PII_TEMPLATES, NON_PII_TEMPLATES):
        if rng.random() < 0.7:
            suffix = rng.choice(["", "", "", ".", ","]) + noise
            parts.insert(
                rng.randint(0, len(parts)),
                _fill_template(rng, rng.choice(templates)) + suffix,
            )
    line, spans = " ".join(parts), []
    while match := re.search(r"<(\w+):(.*?)>", line):
        line = line.replace(match[0], match[2], 1)
        spans.append((match[1], match.start(), match.start() + len(match[2])))
    return line, spans


def _generate_prose(rng: random.Random, noise: str) -> str:
    apply_case = rng.choice(
        [
            str.lower,
            str.lower,
            str.lower,
            str.capitalize,
            str.upper if noise else str.lower,
        ]
    )
    word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else _generate_word(rng)
    next_sentence = f".{noise} {_generate_word(rng).capitalize()}"
    return (
        apply_case(word)
        + rng.choice(
            ["", "", "", "", "", "", ".", next_sentence, next_sentence, ",", ":"]
        )
        + noise
    )


def _generate_word(rng: random.Random, shortest: int = 1) -> str:
    length = max(
        shortest, rng.choice([1, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 9, 10, 12, 18])
    )
    return "".join(rng.choices(f"{string.ascii_lowercase}äçéèñöü", k=length))


def _fill_template(rng: random.Random, template: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "@":
            alphabet = (
                rng.choice(["abcdef", "ABCDEF", string.ascii_letters]) + string.digits
            )
            return "".join(rng.choices(alphabet, k=rng.choice([16, 20, 32, 40, 64])))
        if match[0] == "¤":
            prefix = "".join(
                rng.choices(string.digits, k=rng.choice([12, 14, 15, 15, 18]))
            )
            return next(filter(is_card, (prefix + digit for digit in string.digits)))
        if match[0] in _PLACEHOLDER_ALPHABETS:
            return rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        return (
            _generate_word(rng)
            if match[0] == "~"
            else _generate_word(rng, shortest=2).capitalize()
        )

    resolved_template = re.sub(
        r"\{(.*?)}", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"[#^~`?@¤]", fill_placeholder, resolved_template)
