select entity, coalesce(reason, if(record_value is null, 'tombstone', 'valid')) as verdict, bad_fields,
    count(*) as record_count
from verdicts
group by all
