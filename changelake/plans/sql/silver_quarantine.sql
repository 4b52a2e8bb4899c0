select topic, partition_no, record_offset, reason, bad_fields
from verdicts
where reason is not null
