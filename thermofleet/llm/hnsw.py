"""Hierarchical navigable small-world graphs over unit vectors, built and searched in batches.

All steps work on many vectors at once in numpy. Rows are in random order, so the first
sixteenth of a level's rows makes up the level above it.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # of a node at most
_SPAN = 16  # nodes of a level per node of the level above
_FIRST = 256
_BEAM = 48


def search(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, entry: np.ndarray,
           beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` nodes and similarities per asked vector, in no order (-1: none)."""
    rows = np.arange(len(asked))
    seen = np.zeros((len(asked), len(links)), dtype=bool)
    seen[rows[:, None], entry] = True
    width = max(beam, entry.shape[1])
    ids = np.full((len(asked), width), -1, dtype=np.int64)
    near = np.full(ids.shape, -2.0, dtype=np.float32)
    ids[:, :entry.shape[1]] = entry
    near[:, :entry.shape[1]] = np.einsum("qed,qd->qe", vectors[entry], asked)
    spent = ids < 0
    while len(rows):
        open_near = np.where(spent[rows], -3.0, near[rows])
        pick = np.argpartition(-open_near, min(step, width - 1), axis=1)[:, :step]
        usable = np.take_along_axis(open_near, pick, 1) > -3.0
        live = usable.any(axis=1)
        rows, pick, usable = rows[live], pick[live], usable[live]
        if not len(rows):
            break
        at = rows[:, None]
        spent[at, pick] = True
        found = np.where(usable[:, :, None], links[ids[at, pick]], -1).reshape(len(rows), -1)
        found.sort(axis=1)
        fresh = (found >= 0) & ~seen[at, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        close = np.full(found.shape, -2.0, dtype=np.float32)
        r, c = np.nonzero(fresh)
        seen[rows[r], found[r, c]] = True
        close[r, c] = np.einsum("nd,nd->n", vectors[found[r, c]], asked[rows[r]])
        all_near = np.concatenate((near[rows], close), axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, best, 1)
        ids[rows] = np.take_along_axis(
            np.concatenate((ids[rows], np.where(fresh, found, -1)), axis=1), best, 1)
        spent[rows] = np.take_along_axis(
            np.concatenate((spent[rows], ~fresh), axis=1), best, 1)
    return ids, near


def _diverse(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Per row up to ``most`` of ``ids``: first those closer to the row's vector than to any
    chosen before, then the closest others."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, dtype=bool)
    for k in range(ids.shape[1]):
        crowded = (chosen & (between[:, k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = (ids[:, k] >= 0) & ~crowded
    rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
    return np.take_along_axis(ids, np.argsort(rank, axis=1, kind="stable")[:, :most], 1)


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Link ``new`` nodes to ``chosen`` ones and back."""
    links[new, :chosen.shape[1]] = chosen
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    keep = place < 2 * LINKS
    back = np.full((len(nodes), min(int(count.max(initial=0)), 2 * LINKS)), -1, dtype=np.int64)
    back[np.repeat(np.arange(len(nodes)), count)[keep], place[keep]] = source[keep]
    for a in range(0, len(nodes), 256):
        own = nodes[a:a + 256]
        ids = np.concatenate((links[own], back[a:a + 256]), axis=1)
        ids.sort(axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("qed,qd->qe", vectors[ids], vectors[own]), -2.0)
        links[own] = _diverse(vectors, ids, near, LINKS)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of each level's nodes, top level first; ``vectors`` are unit rows, shuffled."""
    sizes = [len(vectors)]
    while sizes[-1] > _FIRST:
        sizes.append(-(-sizes[-1] // _SPAN))
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, dtype=np.int64)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(_FIRST, min(done, 1024))))
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -2.0)
            k = min(_BEAM, len(new))
            ids = np.argpartition(-among, k - 1, axis=1)[:, :k]
            near = np.take_along_axis(among, ids, 1)
            ids = np.where(near > -2.0, ids + done, -1)
            if done:
                older, close = descend(vectors, [*levels, links[:done]], vectors[new], _BEAM)
                ids = np.concatenate((ids, older), axis=1)
                near = np.concatenate((near, close), axis=1)
                best = np.argpartition(-near, _BEAM - 1, axis=1)[:, :_BEAM]
                ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            chosen = np.concatenate([_diverse(vectors, ids[a:a + 256], near[a:a + 256], LINKS // 2)
                                     for a in range(0, len(new), 256)])
            _connect(vectors, links, new, chosen)
            done = int(new[-1]) + 1
        levels.append(links)
    return levels


def descend(vectors: np.ndarray, levels: list[np.ndarray], asked: np.ndarray,
            beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Search down the levels; the lowest with ``beam``, those above with a narrow one."""
    step = max(1, min(256, (32 << 20) // max(1, len(levels[-1]))))
    parts = []
    for a in range(0, len(asked), step):
        own = asked[a:a + step]
        entry = np.zeros((len(own), 1), dtype=np.int64)
        for links in levels[:-1]:
            ids, near = search(vectors, links, own, np.minimum(entry, len(links) - 1), 8)
            entry = np.take_along_axis(ids, near.argmax(axis=1)[:, None], 1)
        parts.append(search(vectors, levels[-1], own, np.minimum(entry, len(levels[-1]) - 1), beam))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def least_beam(vectors: np.ndarray, levels: list[np.ndarray], least: float, recall: float,
               planted: int = 1024) -> int:
    """The beam that finds at least ``recall`` of the nodes from near copies of them.

    The copies are made for this, at similarity ``least`` in random directions, so it also
    holds for graphs whose own vectors have no near copies. A copy whose whole beam is similar
    enough counts as found, since ``within`` asks it again with a wider one.
    """
    draw = np.random.default_rng(0)
    nodes = draw.choice(len(vectors), min(planted, len(vectors)), replace=False)
    own = vectors[nodes].astype(np.float64)
    aside = draw.normal(size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    copies = (least * own + np.sqrt(1 - least ** 2) * aside).astype(np.float32)
    beam = 32
    while beam < len(vectors):
        ids, near = descend(vectors, levels, copies, beam)
        found = (ids == nodes[:, None]).any(axis=1) | (near >= least - 1e-5).all(axis=1)
        if found.mean() >= recall:
            break
        beam *= 2
    return beam


def within(vectors: np.ndarray, levels: list[np.ndarray], asked: np.ndarray, least: float,
           recall: float, beam: int, audited: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked, node) at similarity ``least`` or more.

    The search starts with ``beam``, which ``least_beam`` finds for a graph. A vector whose
    whole beam is similar enough is asked again with a wider one. Of the others,
    up to ``audited`` are compared with every node, and all beams widen until those have found
    at least ``recall`` of their pairs. A beam as wide as the graph ends both.
    """
    truth = (vectors @ asked[:audited].T >= least).sum(axis=0)
    todo, audit = np.arange(len(asked)), True
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    while len(todo):
        ids, near = descend(vectors, levels, asked[todo], min(beam, len(vectors)))
        hit = (near >= least) & (ids >= 0)
        last = beam >= len(vectors)
        full = hit.all(axis=1) & (not last)
        judged = np.flatnonzero(~full[:audited])
        if audit and not last and hit[judged].sum() < recall * truth[judged].sum():
            beam *= 2
            continue
        audit = False
        row, column = np.nonzero(hit & ~full[:, None])
        pairs.append((todo[row], ids[row, column]))
        todo, beam = todo[full], beam * 4
    return (np.concatenate([p[0] for p in pairs] or [todo]),
            np.concatenate([p[1] for p in pairs] or [todo]))
