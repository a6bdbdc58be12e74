"""A small causal self-attention model over token ids, in numpy.

One attention layer and one feed-forward layer read a window of tokens; the next
token is predicted in two steps, its class and its place in the class, so that a
prediction costs two short softmaxes instead of one over the whole vocabulary.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
INNER = 32
CLASSES = 32
MEMBERS = 64
VOCABULARY = CLASSES * MEMBERS
WINDOW = 32
# Scored windows overlap by half, so that every token past the first ones sees 16 others at least.
STRIDE = 16

SHAPES = {
    "tokens": (VOCABULARY + 1, WIDTH), "places": (WINDOW, WIDTH),
    "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH),
    "widen": (WIDTH, INNER), "widen_bias": (INNER,), "narrow": (INNER, WIDTH),
    "classes": (WIDTH, CLASSES), "class_bias": (CLASSES,),
    "members": (CLASSES, WIDTH, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}
START = VOCABULARY
HIGHEST = np.float32(60)
# Texts are scored in runs of so many tokens.
RUN = 1 << 16
FUTURE = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)


def new_weights(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: (np.zeros(shape) if name.endswith("bias") else
                   rng.normal(0, 0.3 if name == "tokens" else 0.5 / np.sqrt(shape[-2]), shape)).astype(np.float32)
            for name, shape in SHAPES.items()}


def windows(lengths: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that lie behind one another, overlapping where the stride is short.

    Returns the position of every window's tokens and whether they are scored
    there. Each token is scored in exactly one window, with the tokens in front of
    it as far as the window reaches.
    """
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    within = number[:, None] * stride + np.arange(WINDOW)
    scored = within < lengths[owner, None]
    scored[number > 0, :WINDOW - stride] = False
    first = np.cumsum(lengths) - lengths
    return first[owner, None] + np.minimum(within, lengths[owner, None] - 1), scored


def _raised(logits: np.ndarray) -> np.ndarray:
    """The logits' exponentials, in place; what lies above the limit counts as the limit."""
    np.minimum(logits, HIGHEST, out=logits)
    return np.exp(logits, out=logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = _raised(logits)
    raised /= (raised @ np.ones(raised.shape[-1], dtype=np.float32))[..., None]
    return raised


def _read(w: dict, before: np.ndarray) -> dict:
    """The states after attention and feed-forward layer for a batch of windows."""
    x = np.take(w["tokens"], before, axis=0)
    x += w["places"]
    flat = x.reshape(-1, WIDTH)
    joint = np.hstack([w["query"] * np.float32(WIDTH ** -0.5), w["key"], w["value"]])
    made = (flat @ joint).reshape(*before.shape, 3 * WIDTH)
    q, k, v = made[..., :WIDTH], made[..., WIDTH:2 * WIDTH], made[..., 2 * WIDTH:]
    logits = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    logits += FUTURE
    seen = _softmax(logits)
    mixed = (seen @ v).reshape(-1, WIDTH)
    h = mixed @ w["mix"]
    h += flat
    inner = h @ w["widen"]
    inner += w["widen_bias"]
    np.maximum(inner, 0, out=inner)
    return {"flat": flat, "q": q, "k": k, "v": v, "seen": seen, "mixed": mixed, "h": h, "inner": inner,
            "out": h + inner @ w["narrow"]}


def _by_class(targets: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(targets // MEMBERS, kind="stable")
    bounds = np.searchsorted(targets[order] // MEMBERS, np.arange(CLASSES + 1))
    return [(c, order[a:b]) for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]


def log_chances(w: dict, out: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probabilities of the targets, given the states in front of them."""
    order = np.argsort((targets // MEMBERS).astype(np.int8), kind="stable")
    out, wanted = np.take(out, order, axis=0), targets[order]
    classes, members = np.divmod(wanted, MEMBERS)
    logits = out @ w["classes"]
    logits += w["class_bias"]
    logs = _log_pick(logits, classes)
    bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
    for c, (first, last) in enumerate(zip(bounds, bounds[1:])):
        if last > first:
            logits = out[first:last] @ w["members"][c]
            logits += w["member_bias"][c]
            logs[first:last] += _log_pick(logits, members[first:last])
    found = np.empty_like(logs)
    found[order] = logs
    return found


def _log_pick(logits: np.ndarray, picks: np.ndarray) -> np.ndarray:
    wanted = np.minimum(logits[np.arange(len(picks)), picks], HIGHEST)
    return wanted - np.log(_raised(logits) @ np.ones(logits.shape[-1], dtype=np.float32))


def slopes(w: dict, before: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over the scored targets."""
    s = _read(w, before)
    use = np.flatnonzero(scored.ravel())
    out, wanted = s["out"][use], targets.ravel()[use]
    g = {}
    error = _softmax(out @ w["classes"] + w["class_bias"])
    error[np.arange(len(wanted)), wanted // MEMBERS] -= 1
    error /= len(wanted)
    g["classes"], g["class_bias"] = out.T @ error, error.sum(axis=0)
    back = error @ w["classes"].T
    g["members"], g["member_bias"] = np.zeros_like(w["members"]), np.zeros_like(w["member_bias"])
    for c, rows in _by_class(wanted):
        error = _softmax(out[rows] @ w["members"][c] + w["member_bias"][c])
        error[np.arange(len(rows)), wanted[rows] % MEMBERS] -= 1
        error /= len(wanted)
        g["members"][c], g["member_bias"][c] = out[rows].T @ error, error.sum(axis=0)
        back[rows] += error @ w["members"][c].T
    d_out = np.zeros_like(s["out"])
    d_out[use] = back
    g["narrow"] = s["inner"].T @ d_out
    d_inner = (d_out @ w["narrow"].T) * (s["inner"] > 0)
    g["widen"], g["widen_bias"] = s["h"].T @ d_inner, d_inner.sum(axis=0)
    d_h = d_out + d_inner @ w["widen"].T
    g["mix"] = s["mixed"].T @ d_h
    d_mixed = (d_h @ w["mix"].T).reshape(s["v"].shape)
    d_seen = d_mixed @ s["v"].transpose(0, 2, 1)
    d_v = s["seen"].transpose(0, 2, 1) @ d_mixed
    d_logits = s["seen"] * (d_seen - (d_seen * s["seen"]).sum(axis=-1, keepdims=True))
    d_x = d_h
    d_q = d_logits @ s["k"] * np.float32(WIDTH ** -0.5)
    for name, d in (("query", d_q), ("key", d_logits.transpose(0, 2, 1) @ s["q"]), ("value", d_v)):
        d = d.reshape(-1, WIDTH)
        g[name] = s["flat"].T @ d
        d_x = d_x + d @ w[name].T
    g["places"] = d_x.reshape(-1, WINDOW, WIDTH).sum(axis=0)
    ids = before.ravel()
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.r_[True, ids[order][1:] != ids[order][:-1]])
    g["tokens"] = np.zeros_like(w["tokens"])
    g["tokens"][ids[order][starts]] = np.add.reduceat(d_x[order], starts, axis=0)
    return g


def shifted(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each token the one before it; texts begin after a start token."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[np.cumsum(lengths) - lengths] = START
    return before


def train(w: dict, ids: np.ndarray, lengths: np.ndarray, rates: tuple[float, float], seed: int,
          batch: int = 24) -> dict[str, np.ndarray]:
    """The weights after one pass over the texts with Adam; the rate goes from one to the other."""
    places, scored = windows(lengths, stride=WINDOW)
    before = shifted(ids, lengths)
    order = np.random.default_rng(seed).permutation(len(places))
    w = {name: value.copy() for name, value in w.items()}
    first = {name: np.zeros_like(value) for name, value in w.items()}
    second = {name: np.zeros_like(value) for name, value in w.items()}
    steps = range(0, len(order), batch)
    for step, at in enumerate(steps, 1):
        pick = order[at:at + batch]
        g = slopes(w, before[places[pick]], ids[places[pick]], scored[pick])
        rate = rates[0] + (rates[1] - rates[0]) * step / len(steps)
        for name, slope in g.items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope * slope - second[name])
            w[name] -= rate * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return w


def score(w: dict, ids: np.ndarray, lengths: np.ndarray, batch: int = 96) -> np.ndarray:
    """The natural log probability of every token.

    States are made for few windows at a time, which stay in the processor's cache.
    """
    places, scored = windows(lengths)
    before = shifted(ids, lengths)
    states = np.empty((len(ids), WIDTH), dtype=np.float32)
    for at in range(0, len(places), batch):
        rows, use = places[at:at + batch], scored[at:at + batch]
        states[rows[use]] = _read(w, before[rows])["out"][use.ravel()]
    return np.concatenate([log_chances(w, states[at:at + RUN], ids[at:at + RUN])
                           for at in range(0, len(ids), RUN)])
