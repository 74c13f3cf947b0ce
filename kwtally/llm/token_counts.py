"""Token counts of texts under a unigram segmentation, shared between words by a trie."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, MutableSequence, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
# Nodes a trie may grow to before it starts anew, about 200 MB.
MAX_NODES = 1_000_000
# Longer words, such as minified scripts, are segmented without storing nodes.
LONGEST_SHARED = 1000


def read_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with a log-probability each.

    Unigram models store it. BPE models store the order of merges instead;
    their pieces get the logarithm of Zipf's law for their rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    ranked = all(s == int(s) for s in scores.values())
    return {p: -math.log(2 - s) for p, s in scores.items()} if ranked else scores


class WordTrie(dict):
    """Tokens of each word seen; looking up a new word segments it.

    Words are paths in a trie. A node holds the best score of any segmentation
    of its prefix and how many tokens that takes, which depends on the prefix
    alone. A new word therefore only works out the nodes that no earlier word
    shares, and its last node gives its count. A character that ends no piece takes
    one token for each byte. Equal scores go to the longer last piece.
    """

    def __init__(self, pieces: dict[str, float], max_nodes: int = MAX_NODES):
        self.max_nodes = max_nodes
        # Pieces by their characters from last to first; a score lies under "".
        self.endings: dict = {}
        for piece, score in pieces.items():
            at = self.endings
            for character in reversed(piece):
                at = at.setdefault(character, {})
            at[""] = score
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.start()

    def start(self) -> None:
        self.clear()
        # By node and character in one number, which the garbage collector needn't follow.
        self.children: dict[int, int] = {}
        self.scores, self.tokens = [0.0], [0]

    def __missing__(self, word: str) -> int:
        if len(self.scores) > self.max_nodes:
            self.start()
        marked = WORD_START + word
        if len(marked) > LONGEST_SHARED:
            scores, tokens = array("d", [0.0]), array("q", [0])
            for end in range(len(marked)):
                self.grow(range(end + 1), marked, end, scores, tokens)
            return tokens[-1]
        node, path = 0, [0]
        for end, character in enumerate(marked):
            edge = node << 21 | ord(character)
            after = self.children.get(edge)
            if after is None:
                after = self.children[edge] = self.grow(path, marked, end, self.scores, self.tokens)
            node = after
            path.append(node)
        self[word] = count = self.tokens[node]
        return count

    def grow(
        self, path: Sequence[int], marked: str, end: int, scores: MutableSequence[float], counts: MutableSequence[int]
    ) -> int:
        """A new node for the prefix that ends with character ``end``; ``path`` holds those of shorter ones."""
        at = self.endings
        best, tokens = None, 0
        for begin in range(end, -1, -1):
            at = at.get(marked[begin])
            if at is None:
                break
            if "" in at:
                score = at[""] + scores[path[begin]]
                if best is None or score >= best:
                    best, tokens = score, counts[path[begin]] + 1
        if best is None:
            size = len(marked[end].encode("utf-8", "surrogatepass"))
            best, tokens = scores[path[end]] + size * self.unknown, counts[path[end]] + size
        scores.append(best)
        counts.append(tokens)
        return len(scores) - 1


def token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document.

    Texts are cut into words at white space; each word, with a mark for its
    start, is segmented into the most likely pieces. Null and empty texts have
    no tokens. Every row is counted for itself, also when ``doc_id`` is null
    or repeated; an empty table gives no rows. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_seen = WordTrie(pieces)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(words_seen.__getitem__, found)))
            yield pa.record_batch(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )
