with orphans (table_name, column_name, missing_value) as (
    select 'participants', 'countyid', c.countyid::varchar from participants c anti join county p on p.countyid = c.countyid
    union all
    select 'viewers', 'age_group', c.age_group::varchar from viewers c anti join agegroup p on p.age_groupid = c.age_group
    union all
    select 'viewers', 'county', c.county::varchar from viewers c anti join county p on p.countyid = c.county
    union all
    select 'viewers', 'category', c.category::varchar from viewers c anti join viewercategory p on p.catid = c.category
    union all
    select 'votes', 'viewerid', c.viewerid::varchar from votes c anti join viewers p on p.viewerid = c.viewerid
    union all
    select 'votes', 'edition_year', c.edition_year::varchar from votes c anti join edition p on p.edyear = c.edition_year
    union all
    select 'votes', 'partname', c.partname::varchar from votes c anti join participants p on p.partname = c.partname
)
select *, count(*) as orphan_rows from orphans where missing_value is not null group by all
