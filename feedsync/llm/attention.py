"""A small causal self-attention model in numpy, trained and run in batches of context windows."""

from __future__ import annotations

import numpy as np

# Sizes of the model: numbers per token and position, and tokens in a context window.
WIDTH = 16
WINDOW = 16

# Tokens at the start of a window that only give context; the window before has scored them.
OVERLAP = 4

_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


# Classes are chosen in two steps: one of the groups, then one of its members. Class numbers run through group after group.
GROUPS = 16
MEMBERS = 12


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Exponentials of each row's scores, in place, and finite: very high or low scores are shifted first."""
    if len(scores) and max(scores.max(), -scores.min()) > 60:
        scores -= scores.max(axis=1, keepdims=True)
    return np.exp(scores, out=scores)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])


def _turned(blocks: np.ndarray) -> np.ndarray:
    """Each matrix transposed, as a copy, which multiplies faster than a view."""
    return np.ascontiguousarray(blocks.transpose(0, 2, 1))


class AttentionModel:
    """Predicts the class of the next token from the tokens before it in the window."""

    def __init__(self, tokens: int, seed: int = 7):
        random = np.random.default_rng(seed)
        shape = {"token": (tokens, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                 "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH), "group": (WIDTH, GROUPS), "member": (GROUPS, WIDTH, MEMBERS),
                 "group_bias": (GROUPS,), "member_bias": (GROUPS, MEMBERS)}
        self.weights = {name: (random.normal(0, 0 if name.endswith("bias") else WIDTH ** -0.5, size)).astype(np.float32) for name, size in shape.items()}
        # Sums of squared gradients: what has been learned from much moves less in `refine`.
        self.squares = {name: np.zeros_like(value) for name, value in self.weights.items()}

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Query with key, and value with out, as one matrix each: nothing stands between the two, so one product does for both."""
        w = self.weights
        return w["query"] @ w["key"].T * WIDTH ** -0.5, w["value"] @ w["out"]

    def forward(self, tokens: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for windows of token ids; `h` holds what each place tells about the next token."""
        w = self.weights
        match, carry = self.joined()
        x = w["token"].take(tokens, axis=0)
        x += w["place"][:tokens.shape[1]]
        # One product over all windows is much faster than one for each.
        apply = lambda values, weight: (values.reshape(-1, WIDTH) @ weight).reshape(values.shape)
        q, turned = apply(x, match), _turned(x)
        a = q @ turned
        a += _MASK[:tokens.shape[1], :tokens.shape[1]]
        # Scores stay small; the clip only guards against overflow.
        np.exp(np.minimum(a, 60, out=a), out=a)
        a /= (a @ np.ones(tokens.shape[1], np.float32))[..., None]
        mixed = a @ x
        h = apply(mixed, carry)
        h += x
        return {"x": x, "turned": turned, "q": q, "a": a, "mixed": mixed, "h": h}

    def choices(self, last: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of all groups and of the members of each class's own group, for rows of `h` sorted by group.

        `order` sorts the rows, and `bounds` are the borders of the groups.
        """
        w = self.weights
        group, member = np.divmod(classes, MEMBERS)
        # Small numbers are sorted much faster.
        order = np.argsort(group.astype(np.uint8), kind="stable")
        group, member = group.take(order), member.take(order)
        last = last.take(order, axis=0)
        bounds = np.searchsorted(group, np.arange(GROUPS + 1))
        inner = w["member_bias"].take(group, axis=0)
        for g in np.flatnonzero(np.diff(bounds)):
            inner[bounds[g]:bounds[g + 1]] += last[bounds[g]:bounds[g + 1]] @ w["member"][g]
        return {"last": last, "order": order, "bounds": bounds, "group": group, "member": member, "outer": last @ w["group"] + w["group_bias"], "inner": inner}

    def log_chance(self, tokens: np.ndarray, classes: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural log-probability of the given next class at each scored place, in order."""
        h = self.forward(tokens)["h"].reshape(-1, WIDTH)
        c = self.choices(h.take(np.flatnonzero(scored), axis=0), classes[scored])
        rows = np.arange(len(h))[:len(c["order"])]
        chance = 1
        for scores, picked in ((c["outer"], c["group"]), (c["inner"], c["member"])):
            e = _exponentials(scores)
            chance = chance * e[rows, picked].astype(np.float64) / (e @ np.ones(e.shape[1], np.float32))
        result = np.empty(len(rows))
        result[c["order"]] = np.log(np.maximum(chance, 1e-300))
        return result

    def gradients(self, tokens: np.ndarray, classes: np.ndarray, scored: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The distinct tokens, and the gradient of the mean loss over the scored places for their rows and every other weight."""
        w, f = self.weights, self.forward(tokens)
        match, carry = self.joined()
        fold = lambda array: array.reshape(-1, WIDTH)
        at = np.flatnonzero(scored)
        c = self.choices(fold(f["h"]).take(at, axis=0), classes.ravel().take(at))
        rows, bounds, last = np.arange(len(at)), c["bounds"], c["last"]
        for scores, picked in ((c["outer"], c["group"]), (c["inner"], c["member"])):
            e = _exponentials(scores)
            e *= (1 / (max(len(at), 1) * (e @ np.ones(e.shape[1], np.float32))))[:, None]
            e[rows, picked] -= 1 / max(len(at), 1)
        dlast = c["outer"] @ w["group"].T
        # A product with ones sums up rows faster than sum().
        ones = np.ones(max(len(at), len(tokens)), np.float32)
        dmember, dmember_bias = np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
        for g in np.flatnonzero(np.diff(bounds)):
            mine = slice(bounds[g], bounds[g + 1])
            dlast[mine] += c["inner"][mine] @ w["member"][g].T
            dmember[g] = last[mine].T @ c["inner"][mine]
            dmember_bias[g] = ones[mine] @ c["inner"][mine]
        dh = np.zeros_like(f["h"])
        fold(dh)[at[c["order"]]] = dlast
        dmixed = (fold(dh) @ carry.T).reshape(dh.shape)
        ds = dmixed @ f["turned"]
        # Each row of `a` sums up to 1, so the mean of `ds` under it is the product of the mixed values.
        ds -= np.einsum("bij,bij->bi", dmixed, f["mixed"])[..., None]
        ds *= f["a"]
        dq = fold(ds @ f["x"])
        # A place is seen by later ones both as what they match and as what they mix in.
        dx = fold(np.concatenate([f["a"], ds], axis=1).transpose(0, 2, 1) @ np.concatenate([dmixed, f["q"]], axis=1))
        dx += fold(dh)
        dx += dq @ match.T
        ids = tokens.ravel()
        order = np.argsort(ids.astype(np.uint16) if len(w["token"]) <= 1 << 16 else ids, kind="stable")
        ordered = ids.take(order)
        starts = _runs(ordered)
        x, scale = fold(f["x"]), WIDTH ** -0.5
        dmatch, dcarry = x.T @ dq, fold(f["mixed"]).T @ fold(dh)
        places = np.zeros_like(w["place"])
        places[:tokens.shape[1]] = (ones[:len(tokens)] @ dx.reshape(len(tokens), -1)).reshape(-1, WIDTH)
        return ordered[starts], {
            "token": np.add.reduceat(dx.take(order, axis=0), starts), "place": places,
            "query": dmatch @ w["key"] * scale, "key": dmatch.T @ w["query"] * scale, "value": dcarry @ w["out"].T,
            "out": w["value"].T @ dcarry, "group": last.T @ c["outer"], "group_bias": ones[:len(at)] @ c["outer"],
            "member": dmember, "member_bias": dmember_bias}

    def train(self, tokens: np.ndarray, classes: np.ndarray, scored: np.ndarray, steps: int = 1000, batch: int = 256, rate: float = 0.03) -> None:
        """Adam over random batches of windows, with a falling rate."""
        random = np.random.default_rng(11)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(tokens), batch)
            used, gradient = self.gradients(tokens[rows], classes[rows], scored[rows])
            moved = np.zeros_like(self.weights["token"])
            moved[used] = gradient["token"]
            gradient["token"] = moved
            now = rate * (1 - (step - 1) / steps)
            for name, g in gradient.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.weights[name] -= now * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
        self.squares = {name: value * steps for name, value in second.items()}

    def refine(self, tokens: np.ndarray, classes: np.ndarray, scored: np.ndarray, batch: int = 256, rate: float = 0.03) -> None:
        """Learn from each window once more or for the first time, in a random order; only the tokens in a batch move."""
        order = np.random.default_rng(13).permutation(len(tokens))
        for rows in np.array_split(order, -(-len(tokens) // batch)):
            used, gradient = self.gradients(tokens[rows], classes[rows], scored[rows])
            for name, g in gradient.items():
                at = used if name == "token" else np.arange(len(g))
                squares = self.squares[name].take(at, axis=0)
                squares += g * g
                self.squares[name][at] = squares
                np.sqrt(squares, out=squares)
                squares += 1e-8
                g *= rate
                g /= squares
                self.weights[name][at] = self.weights[name].take(at, axis=0) - g

    def rows(self) -> np.ndarray:
        """All weights as rows of WIDTH numbers, those of the tokens first."""
        return np.concatenate([value.reshape(-1, WIDTH) for value in self.weights.values()])

    def replace_rows(self, rows: np.ndarray) -> None:
        """Take over weights in the order of `rows()`."""
        start = 0
        for name, value in self.weights.items():
            self.weights[name] = rows[start:start + value.size // WIDTH].reshape(value.shape).astype(np.float32)
            start += value.size // WIDTH


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens by overlapping windows, and which places a window scores: each token once.

    `first` holds the start of each text in a flat array of tokens, plus the
    end of the last.
    """
    sizes = np.diff(first)
    stride = WINDOW - OVERLAP
    count = np.maximum(-(-(sizes - OVERLAP) // stride), (sizes > 0).astype(np.int64))
    text = np.repeat(np.arange(len(sizes)), count)
    begin = (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * stride
    offset = begin[:, None] + np.arange(WINDOW)
    scored = (offset < sizes[text][:, None]) & ((begin == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    place = first[:-1][text][:, None] + np.minimum(offset, (sizes[text] - 1)[:, None])
    return place, scored
