SELECT * FROM (
    SELECT
        date_slice, rieltor_id,
        bool_or(p.commercial) AS commercial,
        bool_or(p.new_building) AS new_building,
        bool_or(if(source = 'local', p.commercial, p.new_building)) AS swapped_commercial,
        bool_or(if(source = 'local', p.new_building, p.commercial)) AS swapped_new_building
    FROM pairs AS p
    GROUP BY ALL
)
WHERE commercial <> swapped_commercial OR new_building <> swapped_new_building
