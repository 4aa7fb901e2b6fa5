-- The text of the last bio item with one of some labels.
list_filter(bio_items, lambda item: item.item_label IN ($it))[-1].item_text
