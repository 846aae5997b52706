"""Default parameters of the monitoring rules.

Every threshold of the production rules is a parameter here, with the
production value as its default, so a deployment can tune a rule without
touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# Evaluation time used by the plans when the caller gives none: a one-minute
# tick shortly after midday UTC on the last full day of the sample period.
DEFAULT_AS_OF = datetime(2025, 6, 9, 12, 1, tzinfo=UTC)

# Feed names, as carried in the game_type / feed_type columns.
SLOT = "slot"
LIVE = "live"

# Bet statuses that count as settled.
SETTLED_STATUSES = ("COMPLETED", "FINALIZED")

# free_spins values that mark a real-money bet (NULL also does).
REAL_MONEY_FREE_SPINS = ("", "0")

# Identifier and display name of the platform-total row.
TOTAL_GAME_ID = "ALL_GAMES"
TOTAL_GAME_TYPE = "all"
TOTAL_GAME_NAME = "All games (platform total)"


@dataclass(frozen=True)
class VolumeRule:
    """Bet-volume drop: last quarter hour against the previous day's mean."""

    lag: timedelta = timedelta(minutes=2)
    bucket: timedelta = timedelta(minutes=15)
    # The baseline ends this long before the current bucket starts ...
    gap: timedelta = timedelta(hours=1)
    # ... and spans this long.
    baseline_span: timedelta = timedelta(hours=24)
    # The baseline sum is divided by this many buckets (24 h of quarters).
    baseline_buckets: int = 96
    min_baseline: float = 25.0
    game_threshold_pct: float = 25.0
    total_threshold_pct: float = 50.0
    limit: int = 500
    excluded_games: tuple[str, ...] = ()


@dataclass(frozen=True)
class RtpTier:
    """Gates and threshold of one RTP window."""

    window: str
    hours: int
    threshold_pct: float
    slot_min_eur: float
    slot_min_players: int
    slot_min_actions: int
    live_min_eur: float
    live_min_players: int
    live_min_bets: int


# RTP windows: target 94 plus a margin per window, and the volume gates per
# feed (stake in EUR / players / actions or bets).
DEFAULT_RTP_TIERS = (
    RtpTier("4h", 4, 115.0, 10000, 50, 5000, 3000, 20, 300),
    RtpTier("12h", 12, 108.0, 30000, 100, 15000, 8000, 30, 600),
    RtpTier("24h", 24, 105.0, 60000, 200, 30000, 15000, 50, 1200),
)


@dataclass(frozen=True)
class RtpRule:
    """Return-to-player spike over several trailing windows."""

    bucket: timedelta = timedelta(minutes=15)
    tiers: tuple[RtpTier, ...] = DEFAULT_RTP_TIERS
    limit: int = 500


@dataclass(frozen=True)
class InactivityRule:
    """Game that is normally busy (or newly live) but took no bet in an hour."""

    lag: timedelta = timedelta(minutes=2)
    window: timedelta = timedelta(hours=1)
    history_days: int = 7
    min_history_days: int = 2
    min_bets_per_history_day: int = 5
    new_release_days: int = 7
    min_bets_24h_new_release: int = 20
    excluded_games: tuple[str, ...] = ()


@dataclass(frozen=True)
class QualityRule:
    """Missing-dimension checks over the last closed minute."""

    lag: timedelta = timedelta(minutes=2)
    window: timedelta = timedelta(minutes=1)
    # The smallest share reported for a real hit, so it never rounds to 0.
    floor_pct: float = 0.0001


# Field labels of the six missing-dimension checks, in report order.
FIELD_CASINO = "casino (wlId)"
FIELD_COUNTRY = "country"
FIELD_GAME = "game (gameId)"
FIELD_CURRENCY = "currency"
FIELD_PLAYER = "player (wlUserId)"
FIELD_EUR = "EUR conversion"

# Alert rule names whose detector is one missing-dimension check.
NULL_RULE_FIELDS = {
    "null_casino": FIELD_CASINO,
    "null_country": FIELD_COUNTRY,
    "null_game": FIELD_GAME,
    "null_currency": FIELD_CURRENCY,
    "null_player": FIELD_PLAYER,
    "null_eur_conversion": FIELD_EUR,
}


@dataclass(frozen=True)
class SketchSettings:
    """Size of the mergeable distinct-count sketches.

    Theta sketches with 2**16 nominal entries count exactly up to 65,536
    distinct ids and have a relative standard error of about 0.4% above.
    """

    lg_nom_entries: int = 16
