select edition_year, participant_name,
    row_number() over (partition by edition_year order by participant_name) as row_no,
    count(*)::int as modes,
    max(figure) filter (vote_mode = 'Phone') as phone,
    max(figure) filter (vote_mode = 'Facebook') as facebook,
    max(figure) filter (vote_mode = 'Instagram') as instagram,
    max(figure) filter (vote_mode = 'Web') as web
from wide_cells
where edition_year in (2021, 2023)
group by edition_year, participant_name
order by edition_year, participant_name
