with ok_agegroup as (
    select * from agegroup where (length(rtrim(age_group_desc, ' ')) <= 50) is not false
), ok_county as (
    select * from county where (length(rtrim(countyname, ' ')) <= 50) is not false
), ok_edition as (
    select * from edition where length(rtrim(edpresenter, ' ')) <= 255
), ok_category as (
    select * from viewercategory where catname is null or catname in ('Jury', 'Audience')
), ok_participants as (
    select * from participants
    where length(rtrim(partname, ' ')) <= 255
        and (countyid is null or countyid in (select countyid from ok_county))
), ok_viewers as (
    select * from viewers
    where (age_group is null or age_group in (select age_groupid from ok_agegroup))
        and (county is null or county in (select countyid from ok_county))
        and (category is null or category in (select catid from ok_category))
), ok_votes as (
    select * from votes
    where length(rtrim(partname, ' ')) <= 50
        and (votemode is null or votemode in ('Phone', 'Facebook', 'Instagram', 'Web'))
        and (vote is null or vote between 1 and 5)
        and viewerid in (select viewerid from ok_viewers)
        and (edition_year is null or edition_year in (select edyear from ok_edition))
        and partname in (select partname from ok_participants)
), sizes (table_name, rows_read, rows_loaded) as (
    values
        ('agegroup', (select count(*) from agegroup), (select count(*) from ok_agegroup)),
        ('county', (select count(*) from county), (select count(*) from ok_county)),
        ('edition', (select count(*) from edition), (select count(*) from ok_edition)),
        ('viewercategory', (select count(*) from viewercategory), (select count(*) from ok_category)),
        ('participants', (select count(*) from participants), (select count(*) from ok_participants)),
        ('viewers', (select count(*) from viewers), (select count(*) from ok_viewers)),
        ('votes', (select count(*) from votes), (select count(*) from ok_votes))
)
select *, rows_read - rows_loaded as rows_rejected from sizes
