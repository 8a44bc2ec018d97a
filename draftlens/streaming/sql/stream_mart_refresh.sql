SELECT * FROM ${champion_stats_mart}
