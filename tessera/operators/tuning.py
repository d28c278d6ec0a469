"""Hyper-parameter search over distributed fits.

Trials are distributed fits plus validation aggregates; only settings
and losses (a tiny table) live on the driver.  ``random_trials`` draws
settings independently; ``adaptive_search`` starts with random trials and then
proposes settings whose density under the best trials is high relative to the
rest (a tree-structured Parzen estimator, Bergstra et al., 2011).  Trials of a
round run concurrently, or in one call that may share work between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tessera.operators.parallel import run_all


@dataclass(frozen=True)
class Uniform:
    """``round(uniform(low, high) / q) * q`` when ``q`` is set, else the raw draw."""
    low: float
    high: float
    q: float | None = None

    def draw(self, rng: np.random.Generator):
        x = rng.uniform(self.low, self.high)
        return self.quantise(x)

    def quantise(self, x: float):
        x = min(max(x, self.low), self.high)
        if self.q is None:
            return float(x)
        v = round(x / self.q) * self.q
        return int(v) if float(self.q).is_integer() else float(v)


@dataclass(frozen=True)
class Choice:
    options: tuple

    def draw(self, rng: np.random.Generator):
        return self.options[int(rng.integers(len(self.options)))]


@dataclass(frozen=True)
class LogNormal:
    mu: float
    sigma: float

    def draw(self, rng: np.random.Generator):
        return float(np.exp(rng.normal(self.mu, self.sigma)))

    def quantise(self, x: float):
        return float(x)


def one_by_one(objective: Callable[[dict], float], parallelism: int) -> Callable[[list[dict]], list[float]]:
    """Losses of several settings, each from a call of its own, ``parallelism`` at a time."""
    return lambda settings: run_all([lambda s=s: objective(s) for s in settings], parallelism)


def random_trials(objective: Callable[[dict], float] | None, space: dict, n: int, seed: int = 42,
                  parallelism: int = 4, together: Callable[[list[dict]], list[float]] | None = None) -> list[dict]:
    """``n`` settings drawn independently of results, each evaluated by ``objective``, or all by ``together``."""
    rng = np.random.default_rng(seed)
    settings = [{k: dist.draw(rng) for k, dist in space.items()} for _ in range(n)]
    losses = (together or one_by_one(objective, parallelism))(settings)
    return [{"trial_id": i + 1, **s, "loss": float(loss), "status": "ok"}
            for i, (s, loss) in enumerate(zip(settings, losses))]


def _parzen_logpdf(x: float, centres: np.ndarray, low: float, high: float) -> float:
    """Log density of a Gaussian mixture around ``centres`` plus a flat prior component."""
    width = high - low
    bw = max(width / max(1.0, len(centres)) ** 0.5 / 2.0, width * 1e-3)
    comps = [np.exp(-0.5 * ((x - c) / bw) ** 2) / (bw * math.sqrt(2 * math.pi)) for c in centres]
    prior = 1.0 / width
    return math.log((sum(comps) + prior) / (len(centres) + 1))


def _propose(space: dict, history: list[dict], rng: np.random.Generator, gamma: float = 0.25,
             candidates: int = 24) -> dict:
    ranked = sorted(history, key=lambda t: (t["loss"], t["trial_id"]))
    n_good = max(1, int(math.ceil(gamma * len(ranked))))
    good, bad = ranked[:n_good], ranked[n_good:] or ranked[-1:]
    proposal = {}
    for name, dist in space.items():
        g = np.array([t[name] for t in good])
        b = np.array([t[name] for t in bad])
        if isinstance(dist, Choice):
            opts = list(dist.options)
            gw = np.array([1.0 + np.sum(g == o) for o in opts])
            bw = np.array([1.0 + np.sum(b == o) for o in opts])
            draws = rng.choice(len(opts), size=candidates, p=gw / gw.sum())
            score = np.log(gw[draws] / gw.sum()) - np.log(bw[draws] / bw.sum())
            proposal[name] = opts[int(draws[int(np.argmax(score))])]
            continue
        logs = isinstance(dist, LogNormal)
        if logs:
            g, b = np.log(g), np.log(b)
            low, high = dist.mu - 4 * dist.sigma, dist.mu + 4 * dist.sigma
        else:
            low, high = float(dist.low), float(dist.high)
        bw_ = max((high - low) / max(1.0, len(g)) ** 0.5 / 2.0, (high - low) * 1e-3)
        centres = rng.choice(g, size=candidates)
        draws = np.clip(rng.normal(centres, bw_), low, high)
        scores = [_parzen_logpdf(x, g, low, high) - _parzen_logpdf(x, b, low, high) for x in draws]
        best = float(draws[int(np.argmax(scores))])
        proposal[name] = dist.quantise(math.exp(best) if logs else best)
    return proposal


def adaptive_search(objective: Callable[[dict], float] | None, space: dict, max_evals: int = 40,
                    seed: int = 42, startup: int = 10, batch: int = 6, parallelism: int = 6,
                    together: Callable[[list[dict]], list[float]] | None = None) -> list[dict]:
    """Random start, then rounds of ``batch`` proposals guided by all earlier losses.

    ``together`` evaluates all settings of a round in one call, instead of ``objective`` one by one.
    """
    rng = np.random.default_rng(seed)
    history: list[dict] = []

    def run(settings: list[dict]):
        losses = (together or one_by_one(objective, parallelism))(settings)
        for s, loss in zip(settings, losses):
            history.append({"trial_id": len(history) + 1, **s, "loss": float(loss), "status": "ok"})

    first = min(startup, max_evals)
    run([{k: d.draw(rng) for k, d in space.items()} for _ in range(first)])
    while len(history) < max_evals:
        size = min(batch, max_evals - len(history))
        run([_propose(space, history, rng) for _ in range(size)])
    return history


def mark_best(trials: Sequence[dict]) -> list[dict]:
    """Flag the trial with the lowest loss (ties to the lowest trial_id)."""
    best = min(trials, key=lambda t: (t["loss"], t["trial_id"]))["trial_id"]
    return [{**t, "is_best": t["trial_id"] == best} for t in trials]


def cross_validate(df, pipeline, score, fold_col: str = "fold", k: int = 5,
                   parallelism: int = 4) -> list[tuple[int, float, int]]:
    """Refit ``pipeline`` on each fold's complement and score the fold.

    ``score(predictions) -> (value, n_rows)`` evaluates one fold's predictions.
    Every stage (scalers, indexers, imputers) is refitted inside each fold, so
    no statistic of a held-out fold leaks into its model.  Returns
    ``(fold, value, n_rows)`` per fold.
    """
    from pyspark.sql import functions as F

    def one(f: int):
        model = pipeline.fit(df.filter(F.col(fold_col) != f))
        value, n = score(model.transform(df.filter(F.col(fold_col) == f)))
        return f, float(value), int(n)

    return run_all([lambda f=f: one(f) for f in range(k)], parallelism)
