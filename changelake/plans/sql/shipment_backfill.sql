select shipment_id, order_id, image ->> 'carrier' as carrier, image ->> 'status' as status,
    min(event_time) over (partition by shipment_id) as first_seen, event_time as changed_at
from keyed_records
where topic = 'dbserver1.public.shipment' and shipment_id is not null
qualify not is_delete
    and row_number() over (partition by shipment_id order by event_time desc, record_offset desc, partition_no desc) = 1
