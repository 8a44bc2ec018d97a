-- Whole-number arithmetic, so that exact halves go up.
SELECT champion_name, team_position, patch, games_played, wins,
       ((20000 * wins + games_played) // (2 * games_played)) / 10000 AS win_rate,
       ((20000 * games_played + matches) // (2 * matches)) / 10000 AS pick_rate,
       ((200 * (total_kills + total_assists) + greatest(total_deaths, 1)) // (2 * greatest(total_deaths, 1))) / 100
           AS avg_kda
FROM ${attach_patch_totals}
