"""Declared schemas of every input table, as Spark DDL, in source column order.

Readers bind columns by name against these declarations, so a file whose
columns come in another order (or carry extra columns) still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

GAMES = (
    "gameId BIGINT, season INT, week INT, gameDate STRING, gameTimeEastern STRING, "
    "homeTeamAbbr STRING, visitorTeamAbbr STRING, homeFinalScore INT, visitorFinalScore INT"
)

PLAYS = (
    "gameId BIGINT, playId BIGINT, playDescription STRING, quarter INT, down INT, yardsToGo INT, "
    "possessionTeam STRING, defensiveTeam STRING, yardlineSide STRING, yardlineNumber INT, "
    "gameClock STRING, preSnapHomeScore INT, preSnapVisitorScore INT, playNullifiedByPenalty STRING, "
    "absoluteYardlineNumber INT, preSnapHomeTeamWinProbability DOUBLE, "
    "preSnapVisitorTeamWinProbability DOUBLE, expectedPoints DOUBLE, offenseFormation STRING, "
    "receiverAlignment STRING, playClockAtSnap INT, passResult STRING, passLength INT, "
    "targetX DOUBLE, targetY DOUBLE, playAction BOOLEAN, dropbackType STRING, "
    "dropbackDistance DOUBLE, passLocationType STRING, timeToThrow DOUBLE, timeInTackleBox DOUBLE, "
    "timeToSack DOUBLE, passTippedAtLine BOOLEAN, unblockedPressure BOOLEAN, qbSpike BOOLEAN, "
    "qbKneel INT, qbSneak INT, rushLocationType STRING, penaltyYards INT, "
    "prePenaltyYardsGained INT, yardsGained INT, homeTeamWinProbabilityAdded DOUBLE, "
    "visitorTeamWinProbabilityAdded DOUBLE, expectedPointsAdded DOUBLE, isDropback BOOLEAN, "
    "pff_runConceptPrimary STRING, pff_runConceptSecondary STRING, pff_runPassOption INT, "
    "pff_passCoverage STRING, pff_manZone STRING"
)

PBP = (
    "GameId BIGINT, GameDate STRING, Quarter INT, Minute INT, Second INT, OffenseTeam STRING, "
    "DefenseTeam STRING, Description STRING, SeriesFirstDown INT, Yards INT, Formation STRING, "
    "PlayType STRING, IsRush INT, IsPass INT, IsIncomplete INT, IsTouchdown INT, PassType STRING, "
    "IsSack INT, IsChallenge INT, IsChallengeReversed INT, Challenger STRING, IsMeasurement INT, "
    "IsInterception INT, IsFumble INT, IsPenalty INT, IsTwoPointConversion INT, "
    "IsTwoPointConversionSuccessful INT, IsPenaltyAccepted INT, PenaltyTeam STRING, IsNoPlay INT, "
    "PenaltyType STRING"
)

PLAYER_PLAY = (
    "gameId BIGINT, playId BIGINT, nflId BIGINT, teamAbbr STRING, hadRushAttempt INT, "
    "rushingYards INT, hadDropback INT, passingYards INT, sackYardsOffense INT, "
    "hadPassReception INT, receivingYards INT, wasTargettedReceiver INT, "
    "yardageGainedAfterTheCatch INT, fumbles INT, fumbleLost INT, fumbleOutOfBounds INT, "
    "assistedTackle INT, forcedFumbleAsDefense INT, halfSackYardsAsDefense DOUBLE, "
    "passDefensed INT, quarterbackHit INT, sackYardsAsDefense DOUBLE, safetyAsDefense INT, "
    "soloTackle INT, tackleAssist INT, tackleForALoss INT, tackleForALossYardage INT, "
    "hadInterception INT, interceptionYards INT, fumbleRecoveries INT, fumbleRecoveryYards INT, "
    "wasInitialPassRusher INT, penaltyNames STRING, causedPressure BOOLEAN, "
    "timeToPressureAsPassRusher DOUBLE, getOffAsPassRusher DOUBLE, inMotionAtBallSnap BOOLEAN, "
    "shiftSinceLineset BOOLEAN, motionSinceLineset BOOLEAN, wasRunningRoute BOOLEAN, "
    "routeRan STRING, blockedPlayerNFLId1 BIGINT, blockedPlayerNFLId2 BIGINT, "
    "blockedPlayerNFLId3 BIGINT, pressureAllowedAsBlocker INT, "
    "timeToPressureAllowedAsBlocker DOUBLE, pff_defensiveCoverageAssignment STRING, "
    "pff_primaryDefensiveCoverageMatchupNflId BIGINT, "
    "pff_secondaryDefensiveCoverageMatchupNflId BIGINT"
)

PLAYERS = (
    "nflId BIGINT, height STRING, weight INT, birthDate STRING, collegeName STRING, "
    "position STRING, displayName STRING"
)

TRACKING = (
    "gameId BIGINT, playId BIGINT, nflId BIGINT, displayName STRING, frameId INT, "
    "frameType STRING, time STRING, jerseyNumber INT, club STRING, playDirection STRING, "
    "x DOUBLE, y DOUBLE, s DOUBLE, a DOUBLE, dis DOUBLE, o DOUBLE, dir DOUBLE, event STRING"
)

# Weekly files write shirt numbers with or without a leading '#', so they are text there.
TRACKING_FILES = TRACKING.replace("jerseyNumber INT", "jerseyNumber STRING")

VENUES = "Team STRING, City STRING, Closed INT, Lat DOUBLE, Lon DOUBLE"

# The fourteen daily variables of a weather answer, in the order the service returns them.
WEATHER_VARIABLES = [
    "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "apparent_temperature_max", "apparent_temperature_min", "apparent_temperature_mean",
    "precipitation_sum", "rain_sum", "snowfall_sum", "precipitation_hours",
    "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant",
]

WEATHER_PAYLOADS = (
    "team STRING, city STRING, latitude DOUBLE, longitude DOUBLE, elevation DOUBLE, "
    "utc_offset_seconds INT, timezone STRING, daily_time BIGINT, daily_time_end BIGINT, "
    "daily_interval INT, " + ", ".join(f"{v} ARRAY<DOUBLE>" for v in WEATHER_VARIABLES)
)

EVENTS = "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
ORDERS = (
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, o_comment STRING"
)
CUSTOMER = (
    "c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey BIGINT, c_phone STRING, "
    "c_acctbal DOUBLE, c_mktsegment STRING, c_comment STRING"
)

TABLES = {
    "games": GAMES,
    "plays": PLAYS,
    "pbp": PBP,
    "player_play": PLAYER_PLAY,
    "players": PLAYERS,
    "tracking": TRACKING,
    "venues": VENUES,
    "weather_payloads": WEATHER_PAYLOADS,
    "events": EVENTS,
    "embeddings": EMBEDDINGS,
    "orders": ORDERS,
    "customer": CUSTOMER,
}


def struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T.StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL list (none of the declared types holds a comma)."""
    return [part.strip().split()[0] for part in ddl.split(",")]
