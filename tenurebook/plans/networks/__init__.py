"""Graph analysis of agents and cities linked by shared deals."""
