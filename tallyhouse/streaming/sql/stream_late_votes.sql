with dated as (
    select distinct *,
        case when regexp_full_match(votedate, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') and votedate not like '0000%'
            then try_strptime(votedate, '%Y-%m-%d %H:%M:%S') end as moment
    from vote_feed
), delays as (
    select received_at, epoch_us(received_at) - epoch_us(moment) as micros from dated
)
select date_trunc('hour', received_at) as received_hour,
    count(*) filter (micros < 0) as early_rows,
    count(*) filter (micros between 0 and 600000000) as on_time_rows,
    count(*) filter (micros > 600000000) as late_rows,
    count(*) filter (micros is null) as undated_rows
from delays
group by received_hour
