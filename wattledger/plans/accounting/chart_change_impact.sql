SELECT source_id, row_no, coded.allocation AS old_allocation, edited.allocation AS new_allocation, coded.amount
FROM coded JOIN allocations AS edited USING (source_id, row_no)
WHERE edited.is_edited AND edited.allocation <> coded.allocation
