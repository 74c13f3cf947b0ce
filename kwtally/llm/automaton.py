"""Regular expressions over bytes as one deterministic automaton."""

from __future__ import annotations

from re import _constants as op
from re import _parser

ALL = (1 << 256) - 1


class Automaton:
    """Transition array for several patterns at once.

    ``table[state + byte]`` is the next state; states are multiples of 256 and
    begin at ``start``. States from ``accepting`` on end a match of the
    patterns in ``ends[state]``; 0 is the state that no match leaves. Patterns
    may use literals, classes, groups, alternatives and greedy repeats.
    ``anywhere`` lets matches begin at any byte, ``backward`` reads them from
    their end.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backward: bool = False):
        self.silent: list[list[int]] = []
        self.moves: list[list[tuple[int, int]]] = []
        begin, self.finals = self.state(), {}
        if anywhere:
            self.moves[begin].append((ALL, begin))
        for number, pattern in enumerate(patterns):
            first = self.state()
            self.silent[begin].append(first)
            self.finals[self.sequence(_parser.parse(pattern), first, backward)] = number
        self.arrange(*self.subsets(begin))

    def state(self) -> int:
        self.silent.append([])
        self.moves.append([])
        return len(self.moves) - 1

    def sequence(self, items, at: int, backward: bool) -> int:
        """Add states for ``items`` after state ``at``; the last one is returned."""
        for kind, value in reversed(list(items)) if backward else items:
            if kind in (op.LITERAL, op.IN):
                after = self.state()
                self.moves[at].append((byte_set(kind, value), after))
            elif kind is op.SUBPATTERN:
                after = self.sequence(value[3], at, backward)
            elif kind is op.BRANCH:
                after = self.state()
                for choice in value[1]:
                    self.silent[self.sequence(choice, at, backward)].append(after)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.sequence(inner, at, backward)
                after = self.state()
                self.silent[at].append(after)
                if most is op.MAXREPEAT:
                    self.silent[self.sequence(inner, after, backward)].append(after)
                else:
                    for _ in range(most - least):
                        at = self.sequence(inner, at, backward)
                        self.silent[at].append(after)
            else:
                raise ValueError(f"not supported in a pattern: {kind}")
            at = after
        return at

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in self.silent[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return frozenset(found)

    def subsets(self, begin: int) -> tuple[list[list[int]], list[tuple[int, ...]], list[int]]:
        """Subset construction: rows over classes of bytes, patterns ended, class of each byte."""
        classes: dict[tuple, int] = {}
        sets = sorted({bits for moves in self.moves for bits, _ in moves})
        kinds = [classes.setdefault(tuple(bits >> b & 1 for bits in sets), len(classes)) for b in range(256)]
        examples = [kinds.index(k) for k in range(len(classes))]
        number = {frozenset(): 0, self.closure([begin]): 1}
        order, rows = list(number), []
        for subset in order:
            row = []
            for b in examples:
                after = self.closure({t for s in subset for bits, t in self.moves[s] if bits >> b & 1})
                if after not in number:
                    number[after] = len(order)
                    order.append(after)
                row.append(number[after])
            rows.append(row)
        return rows, [tuple(sorted(self.finals[s] for s in x if s in self.finals)) for x in order], kinds

    def arrange(self, rows: list[list[int]], ended: list[tuple[int, ...]], kinds: list[int]) -> None:
        """Join states that no input tells apart and lay out the transition array."""
        blocks: dict = {}
        block = [blocks.setdefault(e, len(blocks)) for e in ended]
        while True:
            finer: dict = {}
            split = [finer.setdefault((block[s], *(block[t] for t in row)), len(finer)) for s, row in enumerate(rows)]
            if len(finer) == len(blocks):
                break
            block, blocks = split, finer
        one = {b: s for s, b in reversed(list(enumerate(block)))}
        order = sorted(one, key=lambda b: (bool(ended[one[b]]), one[b]))
        place = {b: i * 256 for i, b in enumerate(order)}
        self.table = [place[block[rows[one[b]][k]]] for b in order for k in kinds]
        self.start = place[block[1]]
        self.ends = {place[b]: ended[one[b]] for b in order if ended[one[b]]}
        self.accepting = min(self.ends, default=len(self.table))


def byte_set(kind, value) -> int:
    if kind is op.LITERAL:
        return 1 << value
    bits = 0
    for part, x in value:
        if part is op.LITERAL:
            bits |= 1 << x
        elif part is op.RANGE:
            bits |= (1 << x[1] + 1) - (1 << x[0])
        elif part is not op.NEGATE:
            raise ValueError(f"not supported in a class: {part}")
    return ALL & ~bits if value[0][0] is op.NEGATE else bits
