"""Descriptive analysis of champions, teams and players. Most functions take rows of the participant fact table."""
