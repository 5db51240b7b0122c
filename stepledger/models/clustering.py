"""Cluster the records in one cell of a shared account by tracker.

Each tracker is a heavy-tailed mixture component over the features (``traits``), fitted by
expectation-maximisation. Two properties improve the assignment: a tracker sends at most about one
final record per day, and records that arrive within seconds of each other tend to belong to the
same upload.

This module is sent to the executors with each job, so it imports nothing from the package.
"""

from __future__ import annotations

import numpy as np

# Overestimate the initial cluster count, since not every tracker reports every day.
_CLUSTERS_PER_DAILY_RECORD = 2
_LEAST_RECORDS = 8
_SEED_CANDIDATES = 4
_ITERATIONS = 20
_DEGREES_OF_FREEDOM = 8

# A tracker's daily reporting probability is its rate smoothed over about this many days.
_ACTIVITY_DAYS = 5
_DAILY_CHANCE = (0.002, 0.9)

# Odds multiplier for a tracker that sent another record within the upload gap.
_UPLOAD_GAP = np.timedelta64(10, "s")
_UPLOAD_ODDS = 500

# Merge two clusters if they are within this squared distance and share few active days.
_SAME_TRACKER = 18.0
_MOST_SHARED_DAYS = 0.35

# Cap on squared distance during seeding, so that extreme outliers get no extra sampling weight.
_STRANGER = 40.0

# Approximate number of records scored per block, so that their odds fit in the CPU cache.
_BLOCK_ROWS = 128


def whiten(traits: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Whiten the features so that the within-wearer covariance becomes the identity."""
    return np.einsum("nt,at->na", traits, np.linalg.inv(np.linalg.cholesky(cov)))


def cluster_trackers(
    traits: np.ndarray, cov: np.ndarray, dates: np.ndarray, arrivals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's tracker label and squared Mahalanobis distance to its cluster centre.

    Records must be sorted by arrival time. NaN features are ignored.
    """
    is_observed = ~np.isnan(traits)
    complete = traits[is_observed.all(axis=1)]
    if not len(complete):
        return np.zeros(len(traits), dtype=np.int64), np.full(len(traits), np.inf)
    if 2 * len(complete) < len(traits):
        return _cluster_complete_first(traits, cov, dates, arrivals)
    calendar = _ArrivalCalendar(dates, arrivals)
    max_clusters = calendar.usual_records * _CLUSTERS_PER_DAILY_RECORD
    seeds = _select_seeds(
        whiten(complete, cov), min(max_clusters, len(complete) / _LEAST_RECORDS)
    )
    distance_terms = _DistanceTerms(traits, cov)
    blocks = calendar.blocks()
    values = np.c_[np.nan_to_num(traits), is_observed].astype(np.float32)
    centres = complete[seeds]
    daily_probs = np.full((calendar.length, len(centres)), 0.5, np.float32)
    for _ in range(_ITERATIONS):
        model = _TrackerModel(distance_terms, centres, daily_probs)
        sums = np.zeros((len(centres), values.shape[1]))
        sizes = np.zeros(len(centres))
        daily_counts = np.empty_like(daily_probs)
        for block in blocks:
            nearest_weight, rel_weights, odds = model.assign(block)
            normaliser = 1 / _row_sums(odds)
            sizes += normaliser[:, 0] @ odds
            daily_counts[block.days] = (block.finals * normaliser.T) @ odds
            odds *= rel_weights
            sums += odds.T @ (values[block.rows] * (normaliser * nearest_weight))

        totals, counts = np.hsplit(sums, 2)
        centres = (totals + 1e-3 * centres) / (counts + 1e-3)
        keep_mask = sizes >= min(sizes.max(), _LEAST_RECORDS / 2)
        centres = centres[keep_mask]
        daily_probs = calendar.chances(daily_counts[:, keep_mask])

    labels = np.empty(len(traits), np.int64)
    sq_dists = np.empty(len(traits))
    fitted = _TrackerModel(distance_terms, centres, daily_probs)
    for block in blocks:
        labels[block.rows] = best = model.assign(block)[2][:, keep_mask].argmax(axis=1)
        sq_dists[block.rows] = _take_per_row(fitted.distances(block.rows), best)[
            :, 0
        ].clip(min=0)
    return _merge_alternating_clusters(whiten(centres, cov), labels, calendar), sq_dists


def _cluster_complete_first(
    traits: np.ndarray, cov: np.ndarray, dates: np.ndarray, arrivals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the complete records, then assign incomplete records to those clusters day by day.

    Records with missing features from across an account concentrate in a few cells. Where they are
    the majority, they would inflate the estimated tracker count and split each tracker into
    several clusters.
    """
    is_complete = ~np.isnan(traits).any(axis=1)
    calendar = _ArrivalCalendar(dates, arrivals)
    labels = np.full(len(traits), -1)
    sq_dists = np.zeros(len(traits))
    raw_labels, sq_dists[is_complete] = cluster_trackers(
        traits[is_complete], cov, dates[is_complete], arrivals[is_complete]
    )
    _, labels[is_complete], sizes = np.unique(
        raw_labels, return_inverse=True, return_counts=True
    )
    centres = np.column_stack(
        [
            np.bincount(labels[is_complete], feature) / sizes
            for feature in traits[is_complete].T
        ]
    )
    model = _TrackerModel(
        _DistanceTerms(traits, cov), centres, calendar.known_chances(labels)
    )
    for block in calendar.blocks(size=1):
        rows = block.rows
        odds = block.with_known_uploads(
            model.odds(rows, calendar.days[rows])[2], labels
        )
        unassigned = ~is_complete[rows]
        odds[~unassigned] = labels[rows[~unassigned], None] == np.arange(len(centres))
        labels[rows[unassigned]] = best = block.one_a_day(odds)[unassigned].argmax(
            axis=1
        )
        sq_dists[rows[unassigned]] = _take_per_row(
            model.distances(rows[unassigned]), best
        )[:, 0].clip(min=0)
    return labels, sq_dists


class _ArrivalCalendar:
    """Date and arrival-time signals used to assign records to trackers."""

    def __init__(self, dates: np.ndarray, arrivals: np.ndarray):
        unique_dates, self.days, counts = np.unique(
            dates, return_inverse=True, return_counts=True
        )
        self.length, self.usual_records = len(unique_dates), np.median(
            counts[self.days]
        )
        self.is_final = arrivals.astype(dates.dtype) > dates
        self._by_day = np.argsort(self.days)
        self._day_starts = np.cumsum(counts) - counts
        same_upload = (np.diff(arrivals) <= _UPLOAD_GAP) & (np.diff(self.days) != 0)
        self.is_linked = {
            1: np.append(same_upload, False),
            -1: np.append(False, same_upload),
        }
        kernel = np.exp(
            -np.abs(unique_dates[:, None] - unique_dates).astype(float) / _ACTIVITY_DAYS
        )
        self._smoothing = (kernel / kernel.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def chances(self, daily_counts: np.ndarray) -> np.ndarray:
        """Estimate each tracker's daily probability of a final record by smoothing its counts."""
        return (self._smoothing @ daily_counts).clip(*_DAILY_CHANCE)

    def known_chances(self, labels: np.ndarray) -> np.ndarray:
        """Estimate the daily probabilities from labelled records, ignoring label -1."""
        daily_counts = np.zeros((self.length, labels.max() + 1), np.float32)
        is_labelled_final = (labels >= 0) & self.is_final
        np.add.at(
            daily_counts, (self.days[is_labelled_final], labels[is_labelled_final]), 1
        )
        return self.chances(daily_counts)

    def blocks(self, size: int = _BLOCK_ROWS) -> list[_DayBatch]:
        """Group the records into blocks of about ``size`` rows without splitting a day."""
        splits = np.flatnonzero(np.diff(self._day_starts // size)) + 1
        return [
            _DayBatch(self, rows)
            for rows in np.split(self._by_day, self._day_starts[splits])
        ]


class _DayBatch:
    """A block of ``rows`` covering whole ``days``. ``finals`` masks each day's final records."""

    def __init__(self, calendar: _ArrivalCalendar, rows: np.ndarray):
        self.rows = rows
        self.days, self._day_of = np.unique(calendar.days[rows], return_inverse=True)
        is_on_day = self._day_of == np.arange(len(self.days))[:, None]
        self.finals = (is_on_day & calendar.is_final[rows]).astype(np.float32)
        self._interim = np.flatnonzero(~calendar.is_final[rows])
        self._linked = {
            shift: np.flatnonzero(mask[rows])
            for shift, mask in calendar.is_linked.items()
        }
        self.with_neighbours = np.r_[
            rows, *(rows[idx] + shift for shift, idx in self._linked.items())
        ]
        self.their_days = calendar.days[self.with_neighbours]

    def with_uploads(self, odds: np.ndarray) -> np.ndarray:
        """Return the odds for this block's rows, boosted by neighbours in the same upload.

        ``odds`` has one row per entry of ``with_neighbours``.
        """
        row_odds = odds[: len(self.rows)]
        boosts = odds[len(self.rows) :]
        boosts *= _UPLOAD_ODDS / _row_sums(boosts)
        boosts += 1
        for linked in self._linked.values():
            row_odds[linked] *= boosts[: len(linked)]
            boosts = boosts[len(linked) :]
        return row_odds

    def with_known_uploads(self, odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Boost the odds in place using the labels of same-upload neighbours, ignoring label -1."""
        for shift, linked in self._linked.items():
            trackers = labels[self.rows[linked] + shift]
            odds[linked[trackers >= 0], trackers[trackers >= 0]] *= 1 + _UPLOAD_ODDS
        return odds

    def one_a_day(self, odds: np.ndarray) -> np.ndarray:
        """Reduce the odds where final records from the same day compete for a tracker.

        Runs two passes of belief propagation to match final records to trackers.
        """
        unmatched_odds = _take_per_row(odds, odds.argmax(axis=1)) / 100
        beliefs = odds
        for _ in range(2):
            messages = (_row_sums(beliefs) + unmatched_odds) - beliefs
            np.divide(odds, messages, out=messages)
            beliefs = (1 + self.finals @ messages)[self._day_of]
            beliefs -= messages
            beliefs[self._interim] = 1
            np.divide(odds, beliefs, out=beliefs)
        return beliefs


class _DistanceTerms:
    """Precomputed terms of the squared Mahalanobis distances that do not depend on the centres.

    Records with the same observed features share a missingness pattern (``patterns``) and a
    precision matrix (``metrics``).
    """

    def __init__(self, traits: np.ndarray, cov: np.ndarray):
        is_observed = ~np.isnan(traits)
        cholesky = np.linalg.cholesky(cov)
        self.scatter = cov
        self.shown = is_observed.sum(axis=1)
        bitmasks = is_observed @ (1 << np.arange(len(cov)))
        _, first_rows, self.patterns = np.unique(
            bitmasks, return_index=True, return_inverse=True
        )
        self.metrics = np.zeros((len(first_rows), *cov.shape))
        self.terms = np.empty((len(traits), len(cov) + 1), np.float32)
        for pattern, (precision, mask) in enumerate(
            zip(self.metrics, is_observed[first_rows], strict=True)
        ):
            precision[np.ix_(mask, mask)] = np.linalg.inv(cov[np.ix_(mask, mask)])
            has_pattern = self.patterns == pattern
            values = np.nan_to_num(traits[has_pattern])
            weighted = values @ precision
            self.terms[has_pattern] = np.c_[
                -2 * weighted @ cholesky, (weighted * values).sum(axis=1)
            ]


class _TrackerModel:
    """Mixture model that scores a cell's records using tracker centres and daily probabilities."""

    def __init__(
        self,
        distance_terms: _DistanceTerms,
        centres: np.ndarray,
        daily_probs: np.ndarray,
    ):
        self._space = distance_terms
        self._daily_odds = daily_probs / (1 - daily_probs)
        factors = np.c_[whiten(centres, distance_terms.scatter), np.ones(len(centres))]
        self._factors = factors.T.astype(np.float32, order="C")
        self._norms = (
            (centres @ distance_terms.metrics * centres).sum(axis=2).astype(np.float32)
        )

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Return each record's squared distance to each centre, using only observed features."""
        distances = self._space.terms[rows] @ self._factors
        distances += self._norms[self._space.patterns[rows]]
        return distances

    def odds(self, rows: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, ...]:
        """Score each record against every tracker.

        Returns the Student-t weight for the nearest centre, each centre's weight relative to it,
        and the assignment odds.
        """
        rel_weights = self.distances(rows)
        min_sq_dists = _take_per_row(rel_weights, rel_weights.argmin(axis=1))
        if min_sq_dists.min() < 0:
            rel_weights = rel_weights.clip(min=0)
            min_sq_dists = min_sq_dists.clip(min=0)
        rel_weights += _DEGREES_OF_FREEDOM
        np.divide(min_sq_dists + _DEGREES_OF_FREEDOM, rel_weights, out=rel_weights)
        rel_weights[rel_weights < 0.01] = 0.01
        odds = _half_powers(rel_weights, _DEGREES_OF_FREEDOM + self._space.shown[rows])
        odds *= self._daily_odds[days]
        return 1 / (1 + min_sq_dists / _DEGREES_OF_FREEDOM), rel_weights, odds

    def assign(self, block: _DayBatch) -> tuple[np.ndarray, ...]:
        """Score a block as in ``odds``, applying upload boosts and the one-per-day constraint."""
        nearest_weight, rel_weights, odds = self.odds(
            block.with_neighbours, block.their_days
        )
        in_block = slice(len(block.rows))
        return (
            nearest_weight[in_block],
            rel_weights[in_block],
            block.one_a_day(block.with_uploads(odds)),
        )


def _half_powers(base: np.ndarray, numerators: np.ndarray) -> np.ndarray:
    """Raise each row to the power ``numerators / 2``, which must be at least 2.

    Uses exponentiation by squaring for the most common exponent.
    """
    mode = int(np.bincount(numerators).argmax())
    power = base * base
    *bits, half_bit = f"{mode:b}"[1:]
    for position, bit in enumerate(bits):
        if position:
            power *= power
        if bit == "1":
            power *= base
    if half_bit == "1":
        power *= np.sqrt(base)
    other_rows = np.flatnonzero(numerators != mode)
    power[other_rows] = base[other_rows] ** (numerators[other_rows, None] / 2).astype(
        np.float32
    )
    return power


def _select_seeds(points: np.ndarray, count: float) -> list[int]:
    """Return the indices of well-separated initial centres, chosen by greedy k-means++."""
    rng = np.random.default_rng(0)
    seeds = []
    min_sq_dists = np.full(len(points), _STRANGER)
    norms = (points**2).sum(axis=1)
    factors = np.ascontiguousarray(-2 * points.T)
    while len(seeds) < count and min_sq_dists.sum() > 0:
        candidates = rng.choice(
            len(points), _SEED_CANDIDATES, p=min_sq_dists / min_sq_dists.sum()
        )
        sq_dists = points[candidates] @ factors
        sq_dists += norms[candidates, None]
        sq_dists += norms
        sq_dists[sq_dists < 0] = 0
        np.minimum(sq_dists, min_sq_dists, out=sq_dists)
        best = sq_dists.sum(axis=1).argmin()
        seeds.append(candidates[best])
        min_sq_dists = sq_dists[best]
    return seeds


def _merge_alternating_clusters(
    centres: np.ndarray, labels: np.ndarray, calendar: _ArrivalCalendar
) -> np.ndarray:
    """Merge nearby clusters that are rarely active on the same day.

    A tracker sends one record per day, so frequent overlap indicates two separate trackers.
    """
    sq_dists = _squared_distances(centres, centres)
    while True:
        active = np.zeros((len(centres), calendar.length))
        active[labels, calendar.days] = 1
        shared_days = active @ active.T
        min_active_days = np.minimum.outer(
            shared_days.diagonal(), shared_days.diagonal()
        )
        distances = np.where(
            shared_days < _MOST_SHARED_DAYS * min_active_days, sq_dists, np.inf
        )
        cluster_ids = np.arange(len(centres))
        nearest = distances.argmin(axis=1)
        should_merge = (nearest[nearest] == cluster_ids) & (
            distances.min(axis=1) <= _SAME_TRACKER
        )
        if not should_merge.any():
            return labels
        labels = np.where(should_merge, np.minimum(cluster_ids, nearest), cluster_ids)[
            labels
        ]


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values[np.arange(len(values)), columns, None]


def _row_sums(values: np.ndarray) -> np.ndarray:
    return np.einsum("rc->r", values)[:, None]


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)).clip(min=0)
