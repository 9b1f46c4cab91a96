"""An n-gram language model trained on a full corpus and stored as Elias-Fano tries.

Texts are ASCII-lowercased and tokenized into words plus an end-of-text marker. No n-grams are pruned. The model uses
interpolated absolute discounting, down to unigram frequencies with add-0.5 smoothing for each word and the unknown
token. Because the model grows with the corpus, it is sharded by first word, and scoring routes each text's n-grams to
their shards. Only the highest-order n-grams are shuffled, one per token: lower-order n-grams are their prefixes and
correspond to internal trie nodes.
"""

from kilnwatch.llm.ngram.scoring import score_texts
from kilnwatch.llm.ngram.training import train_model

__all__ = ["score_texts", "train_model"]
