select topic, partition_no, record_offset, reason, bad_fields, record_value
from verdicts
where reason is not null
