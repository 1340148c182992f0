-- The whole menu.
SELECT menu_item_id, item_name, category, price FROM menu_items
