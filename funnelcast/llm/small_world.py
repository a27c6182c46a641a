"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy batches."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 24
BUILD_BEAM = 48
SHRINK = 16  # each level holds this share of the level below
BATCH = 1_024


def _top(ids: np.ndarray, near: np.ndarray, *more: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of each row, repeated ids once. Missing ids are -1."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, near, *more = (np.take_along_axis(x, order, 1) for x in (ids, near, *more))
    again = np.zeros(ids.shape, bool)
    again[:, 1:] = ids[:, 1:] == ids[:, :-1]
    near = np.where(again | (ids < 0), -2, near)
    order = np.argsort(-near, axis=1, kind="stable")[:, :k]
    ids, near, *more = (np.take_along_axis(x, order, 1) for x in (ids, near, *more))
    return np.where(near > -2, ids, -1), near, *more


class SmallWorld:
    """Vectors in a random order, so that each upper level is a prefix of the one below it."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(max(NEIGHBOURS, sizes[-1] // SHRINK))
        self.levels = [np.full((n, NEIGHBOURS), -1, np.int32) for n in sizes]
        for level in range(len(sizes) - 1, -1, -1):
            self._build(level)

    def _near(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]), -2)

    def _choose(self, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of each row's candidates, nearest first, those that lie nearer to the query than to any already chosen.

        Free places then go to the nearest of the others.
        """
        found = self.vectors[ids]
        among = np.einsum("qid,qjd->qij", found, found)
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            blocked = (np.where(taken, among[:, k], -2) > near[:, k, None]).any(axis=1)
            taken[:, k] = ~blocked & (ids[:, k] >= 0)
        order = np.argsort(np.where(taken, 0, 1) + np.where(ids < 0, 2, 0), axis=1, kind="stable")[:, :NEIGHBOURS]
        return np.take_along_axis(ids, order, 1)

    def _build(self, level: int) -> None:
        links = self.levels[level]
        done = 0
        while done < len(links):
            upto = min(len(links), max(4 * NEIGHBOURS, done + min(done, BATCH)))
            new = np.arange(done, upto)
            queries = self.vectors[new]
            among = queries @ queries.T
            np.fill_diagonal(among, -2)
            k = min(len(new), BUILD_BEAM)
            close = np.argpartition(-among, k - 1, axis=1)[:, :k]
            ids, near = new[close], np.take_along_axis(among, close, 1)
            if done:
                old, old_near = self.search(queries, BUILD_BEAM, level, done)
                ids, near = np.concatenate([ids, old], 1), np.concatenate([near, old_near], 1)
            ids, near = _top(np.where(near > -2, ids, -1), near, k=BUILD_BEAM)
            chosen = self._choose(ids, near)
            links[new, : chosen.shape[1]] = chosen
            self._link_back(links, new, chosen)
            done = upto

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Let the chosen neighbours link to the new nodes too, choosing again where that is too many."""
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1])[: len(target)])
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        own = target[first]
        offered = np.full((len(own), NEIGHBOURS), -1, np.int64)
        fits = place < NEIGHBOURS
        offered[np.searchsorted(own, target[fits]), place[fits]] = source[fits]
        for k in range(0, len(own), BATCH):
            node = own[k : k + BATCH]
            ids = np.concatenate([links[node], offered[k : k + BATCH]], 1)
            ids, near = _top(ids, self._near(self.vectors[node], ids), k=ids.shape[1])
            links[node] = self._choose(ids, near)

    def search(self, queries: np.ndarray, beam: int, level: int = 0, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for each query and their cosines, nearest first; -1 where there are none."""
        start = np.tile(np.arange(min(NEIGHBOURS, known or len(self.levels[-1]))), (len(queries), 1))
        near = self._near(queries, start)
        for upper in range(len(self.levels) - 1, level, -1):
            start, near = self._walk(queries, start, near, 8, self.levels[upper])
        return self._walk(queries, start, near, beam, self.levels[level])

    def _walk(self, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, beam: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Open the best unopened nodes of every query's beam until none is left."""
        opened = np.zeros(ids.shape, bool)
        active = np.arange(len(queries))
        out_ids, out_near = np.full((len(queries), beam), -1, np.int64), np.full((len(queries), beam), -2.0, np.float32)
        ids, near, opened = _top(ids, near, opened, k=beam)
        while len(active):
            rank = np.where(opened | (ids < 0), -3, near)
            best = np.argsort(-rank, axis=1, kind="stable")[:, :4]
            live = np.take_along_axis(rank, best, 1) > -2
            done = ~live[:, 0]
            if done.any():
                out_ids[active[done], : ids.shape[1]], out_near[active[done], : ids.shape[1]] = ids[done], near[done]
                active, ids, near, opened, best, live = (x[~done] for x in (active, ids, near, opened, best, live))
                if not len(active):
                    break
            nodes = np.where(live, np.take_along_axis(ids, best, 1), -1)
            np.put_along_axis(opened, best, True, 1)
            met = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            met_near = self._near(queries[active], met)
            # A node that is already in the beam comes first among equals, so it stays opened.
            ids, near, opened = _top(
                np.concatenate([ids, met], 1), np.concatenate([near, met_near], 1), np.concatenate([opened, np.zeros(met.shape, bool)], 1), k=beam
            )
        return out_ids, out_near
