"""PII detection and redaction, using regular expressions for fixed formats and a trained tagger for the rest."""

from kilnwatch.llm.pii.examples import starter_examples
from kilnwatch.llm.pii.redaction import find_personal_data
from kilnwatch.llm.pii.tagger import Tagger, fit_tagger

__all__ = ["Tagger", "find_personal_data", "fit_tagger", "starter_examples"]
