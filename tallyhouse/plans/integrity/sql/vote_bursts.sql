with counted as (
    select *, count(*) over (partition by viewerid) as ballots, count(*) over (
        partition by viewerid order by epoch_us(votedate) range between current row and 59999999 following
    ) as peak_ballots
    from (select distinct viewerid, votedate from votes)
)
select viewerid, peak_ballots, votedate as peak_start, ballots
from counted
where peak_ballots >= 10
qualify row_number() over (partition by viewerid order by peak_ballots desc, votedate) = 1
