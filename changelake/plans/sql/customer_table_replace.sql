select integers[1] as customerid, texts[2] as firstname, texts[3] as lastname, texts[4] as emailaddress,
    texts[5] as delivery_note_free_text
from csv_rows
where file_name = 'customer.csv' and is_good
