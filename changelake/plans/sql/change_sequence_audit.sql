select this.entity, this.partition_no, this.record_offset, this.row_id, this.line_item, this.event_time,
    case
        when this.op = 'c' and this.existed then 'insert_on_existing'
        when this.op = 'u' and not this.existed then 'update_on_missing'
        when this.op = 'd' and not this.existed then 'delete_on_missing'
        when this.op in ('u', 'd') and (
            coalesce(claim.customer_id, was.customer_id) is distinct from was.customer_id
            or coalesce(claim.first_name, was.first_name) is distinct from was.first_name
            or coalesce(claim.last_name, was.last_name) is distinct from was.last_name
            or coalesce(claim.email, was.email) is distinct from was.email
            or coalesce(claim.product_id, was.product_id) is distinct from was.product_id
            or coalesce(claim.product_name, was.product_name) is distinct from was.product_name
            or coalesce(claim.category, was.category) is distinct from was.category
            or coalesce(claim.price, was.price) is distinct from was.price
            or coalesce(claim.order_id, was.order_id) is distinct from was.order_id
            or coalesce(claim.line_item, was.line_item) is distinct from was.line_item
            or coalesce(claim.quantity, was.quantity) is distinct from was.quantity
            or coalesce(claim.order_date, was.order_date) is distinct from was.order_date
            or coalesce(claim.line_total, was.line_total) is distinct from was.line_total
        ) then 'before_mismatch'
    end as finding
from changes as this
join (select * from images where side = 'before' and not is_copy) as claim using (topic, partition_no, record_offset)
left join changes as was
    on was.entity = this.entity and was.row_id = this.row_id and was.line_item is not distinct from this.line_item
    and was.change_no = this.change_no - 1
where finding is not null
