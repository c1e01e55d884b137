"""The three modelled positions as data: which plays credit a player, which season columns
are lagged, and which terms each model variant uses.

The term lists are the hand-chosen formulas of the original analysis, kept in formula
order because the collinearity screen walks terms in that order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Play metrics computed per player and year; lagged into every feature table.
PLAY_METRICS = ("averageEpa", "totalEpa", "averageWpa", "totalWpa", "snaps")

# Seasons ranked at most this well within their position make up the modelled population.
TOP_N = 75
# Share of feature rows used for training, and the seed of the repeatable split.
TRAIN_FRACTION = 0.75
SPLIT_SEED = 999
LABEL = "PPRPG"


@dataclass(frozen=True)
class PositionSpec:
    position: str
    role: str
    name_column: str
    id_column: str
    # (source column in the season table, name of the lagged feature)
    season_lags: tuple[tuple[str, str], ...]
    variants: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def lagged_features(self) -> list[str]:
        return [out for _, out in self.season_lags] + [f"prev_year_{m}" for m in PLAY_METRICS]

    @property
    def full_terms(self) -> tuple[str, ...]:
        return self.variants["full"]


def _p(*names: str) -> tuple[str, ...]:
    return tuple(n if n == "Age" else f"prev_year_{n}" for n in names)


RB = PositionSpec(
    position="RB",
    role="rusher",
    name_column="rusher_player_name",
    id_column="rusher_player_id",
    season_lags=(
        ("PPRPG", "prev_year_PPRPG"),
        ("PosRank", "prev_year_rank"),
        ("G", "prev_year_G"),
        ("GS", "prev_year_GS"),
        ("RushingY_A", "prev_year_RushingY_A"),
        ("RushingAtt", "prev_year_Rushingatt"),
        ("RushingTD", "prev_year_RushingTD"),
        ("ReceivingTgt", "prev_year_ReceivingTgt"),
        ("ReceivingY_R", "prev_year_ReceivingY_R"),
        ("ReceivingTD", "prev_year_ReceivingTD"),
    ),
    variants={
        "full": _p("PPRPG", "rank", "Age", "G", "GS", "RushingY_A", "Rushingatt",
                   "averageEpa", "totalEpa", "averageWpa", "totalWpa", "RushingTD",
                   "ReceivingTgt", "ReceivingY_R", "ReceivingTD", "snaps"),
        "trimmed": _p("PPRPG", "Age", "G", "GS", "RushingY_A", "averageEpa", "averageWpa",
                      "ReceivingTgt", "snaps"),
    },
)

WR = PositionSpec(
    position="WR",
    role="receiver",
    name_column="receiver_player_name",
    id_column="receiver_player_id",
    season_lags=(
        ("PPRPG", "prev_year_PPRPG"),
        ("PosRank", "prev_year_rank"),
        ("G", "prev_year_G"),
        ("GS", "prev_year_GS"),
        ("RushingAtt", "prev_year_Rushingatt"),
        ("RushingTD", "prev_year_RushingTD"),
        ("ReceivingTgt", "prev_year_ReceivingTgt"),
        ("ReceivingY_R", "prev_year_ReceivingY_R"),
        ("ReceivingTD", "prev_year_ReceivingTD"),
    ),
    variants={
        "full": _p("PPRPG", "rank", "Age", "G", "GS", "Rushingatt", "RushingTD",
                   "averageEpa", "totalEpa", "averageWpa", "totalWpa", "ReceivingTgt",
                   "ReceivingY_R", "ReceivingTD", "snaps"),
        "trimmed": _p("PPRPG", "rank", "Age", "Rushingatt", "RushingTD", "averageWpa",
                      "totalWpa", "ReceivingTgt", "snaps"),
        # The alternative trimmed model that also keeps games and games started.
        "script": _p("PPRPG", "rank", "Age", "G", "GS", "Rushingatt", "RushingTD",
                     "averageWpa", "totalWpa", "ReceivingTgt", "snaps"),
    },
)

QB = PositionSpec(
    position="QB",
    role="passer",
    name_column="passer_player_name",
    id_column="passer_player_id",
    season_lags=(
        ("PPRPG", "prev_year_PPRPG"),
        ("PosRank", "prev_year_rank"),
        ("G", "prev_year_G"),
        ("GS", "prev_year_GS"),
        ("RushingAtt", "prev_year_Rushingatt"),
        ("RushingTD", "prev_year_RushingTD"),
        ("PassingCmp", "prev_year_PassingCmp"),
        ("PassingAtt", "prev_year_PassingAtt"),
        ("PassingYds", "prev_year_PassingYds"),
        ("PassingTD", "prev_year_PassingTD"),
    ),
    variants={
        "full": _p("PPRPG", "rank", "Age", "G", "GS", "Rushingatt", "RushingTD",
                   "averageEpa", "totalEpa", "averageWpa", "totalWpa", "PassingCmp",
                   "PassingAtt", "PassingYds", "PassingTD", "snaps"),
        "trimmed": _p("PPRPG", "Age", "Rushingatt", "RushingTD", "totalWpa", "PassingCmp",
                      "PassingAtt", "PassingTD", "snaps"),
    },
)

POSITIONS: dict[str, PositionSpec] = {"RB": RB, "WR": WR, "QB": QB}

# Model variants in report order: (position, variant).
MODELS: tuple[tuple[str, str], ...] = (
    ("RB", "full"), ("RB", "trimmed"),
    ("WR", "full"), ("WR", "trimmed"), ("WR", "script"),
    ("QB", "full"), ("QB", "trimmed"),
)
