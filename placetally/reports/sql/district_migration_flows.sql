WITH flows AS (
    SELECT CAST(year(moved_at) AS INTEGER) AS move_year, from_district, to_district,
           count(*) AS moves, count(DISTINCT pmi_id) AS people
    FROM district_moves
    GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves
FROM flows f
LEFT JOIN flows back
       ON back.move_year = f.move_year
      AND back.from_district = f.to_district AND back.to_district = f.from_district
