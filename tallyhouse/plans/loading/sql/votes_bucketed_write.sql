select edition_year, count(*) as vote_rows, count(viewers.viewerid) as known_viewer_rows
from votes
left join viewers on viewers.viewerid = votes.viewerid
group by edition_year
