"""Domain constants of the football-league preset.

Operators take these as arguments; this module only supplies the defaults for
the league snapshot tables.
"""

from __future__ import annotations

# Key of the salary cap row in the key-value league settings table.
SALARY_CAP_KEY = "Salary Cap (in tens of thousands)"

# Money columns are stored in units of 10,000.
MONEY_UNIT = 10_000

# The 17 position groups (peer groups) of the league.
POSITION_GROUPS = ["QB", "RB", "FB", "TE", "WR", "T", "G", "C", "DE", "DT", "OLB", "ILB",
                   "CB", "S", "K", "P", "LS"]

# The 28 depth-chart position codes.
POSITIONS = ["QB", "RB", "FB", "TE", "SE", "FL", "LT", "RT", "LG", "RG", "C", "LDE", "RDE",
             "LDT", "RDT", "NT", "SLB", "WLB", "MLB", "SILB", "WILB", "LCB", "RCB", "SS", "FS",
             "K", "P", "LS"]

# Season score weights on the s_ statistics columns (weight, columns).
SEASON_SCORE_WEIGHTS = [
    (0.04, ["s_passing_yards"]),
    (0.1, ["s_rushing_yards", "s_receiving_yards"]),
    (0.4, ["s_sacks_x10"]),
    (0.5, ["s_assists", "s_key_run_blocks"]),
    (1.0, ["s_tackles", "s_passes_defensed", "s_pancake_blocks", "s_punts_inside_20"]),
    (3.0, ["s_fumbles_forced", "s_fumbles_recovered", "s_field_goals_made"]),
    (4.0, ["s_touchdown_passes"]),
    (5.0, ["s_interceptions"]),
    (6.0, ["s_rushing_touchdowns", "s_receiving_touchdowns", "s_punt_returns_touchdowns",
           "s_kick_return_touchdowns"]),
    (-1.0, ["s_sacked"]),
    (-2.0, ["s_intercepted", "s_fumbles"]),
    (-3.0, ["s_sacks_allowed"]),
]
# Missed field goals (attempted - made) also weigh -2.
MISSED_FIELD_GOAL_WEIGHT = -2.0
# Linemen get 2.5 points per game started.
LINEMAN_GROUPS = ["C", "G", "T"]
LINEMAN_START_POINTS = 2.5

# Starters per team by position group for the n-th baseline; others have 1.
STARTERS = {"WR": 3, "T": 2, "G": 2, "DE": 2, "DT": 2, "OLB": 2, "CB": 2, "S": 2}
TEAMS = 32

# Hybrid baseline: groups measured on special-teams plays, and groups whose
# marginal peers are the lowest scorers among regular players.
SPECIAL_TEAMS_GROUPS = ["K", "P", "LS"]
LOW_SCORER_GROUPS = ["QB", "C", "G", "T", "K", "P", "LS"]

# Combine drills where 0 means "not measured".
UNMEASURED_ZERO_COLUMNS = ["dash", "agility", "jump", "cognitive", "strength"]
# Columns scored relative to the entrant's peer group, and those where lower is better.
PEER_Z_COLUMNS = ["dash", "strength", "agility", "jump", "position_specific", "height", "weight"]
LOWER_IS_BETTER = ["dash", "agility"]

# The 22 scouted skills, in table order.
SCOUTING_SKILLS = [
    "screen_passes", "short_passes", "deep_passes", "accuracy", "read_defense", "power_inside",
    "elusiveness", "speed_outside", "avoid_drops", "route_running", "run_blocking",
    "pass_blocking", "run_defense", "pass_rush_technique", "man_to_man_defense",
    "zone_defense", "intercepting", "kicking_accuracy", "kicking_power", "punting_power",
    "long_snapping", "special_teams",
]

# Skill families and the families each position group keeps.
SKILL_FAMILIES = {
    "passing": ["screen_passes", "short_passes", "deep_passes", "accuracy", "read_defense"],
    "rushing": ["power_inside", "elusiveness", "speed_outside"],
    "receiving": ["avoid_drops", "route_running"],
    "blocking": ["run_blocking", "pass_blocking"],
    "defence": ["run_defense", "pass_rush_technique", "man_to_man_defense", "zone_defense",
                "intercepting"],
    "kicking": ["kicking_accuracy", "kicking_power"],
    "punting": ["punting_power"],
    "snapping": ["long_snapping"],
    "teams": ["special_teams"],
}
GROUP_FAMILIES = {
    "QB": ["passing"],
    "RB": ["rushing", "receiving", "teams"],
    "FB": ["rushing", "receiving", "blocking", "teams"],
    "TE": ["rushing", "receiving", "blocking", "teams"],
    "WR": ["rushing", "receiving", "blocking", "teams"],
    "C": ["blocking", "snapping"],
    "G": ["blocking", "snapping"],
    "T": ["blocking", "snapping"],
    "DE": ["defence", "teams"],
    "DT": ["defence", "teams"],
    "OLB": ["defence", "teams"],
    "ILB": ["defence", "teams"],
    "CB": ["defence", "teams"],
    "S": ["defence", "teams"],
    "K": ["kicking"],
    "P": ["punting"],
    "LS": ["blocking", "snapping", "teams"],
}

# Report bands of draft rounds: (label, rounds), first match wins.
ROUND_BANDS = [("Round 1", [1]), ("Rounds 2-3", [2, 3]), ("Rounds 4-7", [4, 5, 6, 7])]
ROUND_BAND_DEFAULT = "Undrafted"

# Position families of depth-chart codes for outcome reports.
POSITION_FAMILIES = {
    "QB": ["QB"],
    "Backs": ["RB", "FB"],
    "Receivers": ["SE", "FL"],
    "TE": ["TE"],
    "Line": ["LT", "RT", "LG", "RG", "C"],
    "Front": ["LDE", "RDE", "LDT", "RDT", "NT"],
    "Linebackers": ["SLB", "WLB", "MLB", "SILB", "WILB"],
    "Secondary": ["LCB", "RCB", "SS", "FS"],
    "Specialists": ["K", "P", "LS"],
}
POSITION_FAMILY_DEFAULT = "Other"

# Coaching roles whose scouting ability informs a team's draft.
STAFF_ROLES = {"scout_hc": "Head Coach", "scout_oc": "Offensive Coordinator",
               "scout_dc": "Defensive Coordinator", "scout_asst": "Assistant Coach"}

# Feature name patterns excluded by the shared ablation profile.
DEFAULT_ABLATION_EXCLUDE = ["interviewed", "scout_*", "delta_*", "college", "college_*"]

# Default training settings.
DEFAULT_SEED = 42
DEFAULT_RECALL_FLOOR = 0.95
DEFAULT_SURPLUS_THRESHOLD = 0.0
CENSOR_BUFFER = 20
TEST_SHARE = 0.2

# Position groups an entrant may be re-evaluated in (own group first); groups not
# listed stay where they are.
GROUP_TRANSITIONS = {
    "T": ["T", "G", "C"],
    "G": ["G", "C"],
    "C": ["C"],
    "DE": ["DE", "DT"],
    "DT": ["DT"],
    "CB": ["CB", "S"],
    "S": ["S"],
    "OLB": ["OLB", "ILB"],
    "ILB": ["ILB"],
}
