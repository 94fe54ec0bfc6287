"""Query plans: each function composes operators into one report or job."""
