"""Page layout analysis: group elements by container, detect boilerplate from markup and select the main content."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from seatkeeper.llm.markup import CONTAINER_TAGS, HEADING_TAGS, TextBlock, Element, Page

# Score multiplier for text in an <article> or under an <h1>, and the fixed bonus for being in an <article>.
_MARKED_FACTOR, _ARTICLE_CHARS = 4, 200


class PageLayout:
    """A page with each element's nearest container (`slot`), its boilerplate (`furniture`) and its `content` blocks."""

    def __init__(self, page: Page):
        self.page = page
        self.elements = [part for part in page.parts if type(part) is Element]
        self.slot: dict[Element, Element] = {}
        self._article: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            self.slot[element] = (
                element if element.tag in CONTAINER_TAGS else self.slot[element.parent]
            )
            self._article[element] = (
                element if element.tag == "article" else self._article[element.parent]
            )

        self.furniture: set[Element] = set()
        wrappers = self._wrappers()
        for element in self.elements:
            is_boilerplate = (
                element.parent in self.furniture
                or element.furniture
                and element not in wrappers
            )
            if is_boilerplate and not self._heads_article(element):
                self.furniture.add(element)
        self.content = [
            block for block in page.blocks() if block.element not in self.furniture
        ]

    def prose(self, blocks: list[TextBlock]) -> Counter[Element]:
        """Count the prose (non-link) characters in each container."""
        prose_chars = Counter()
        for block in blocks:
            prose_chars[self.slot[block.element]] += block.prose_chars
        return prose_chars

    def main_blocks(
        self,
        candidate_blocks: list[TextBlock],
        typical_prose_chars: Mapping[int, float],
        template_classes: Sequence[Sequence[int]] = (),
    ) -> Iterator[TextBlock]:
        """Return the blocks within the highest-scoring container and its related containers, excluding menus.

        `typical_prose_chars` maps a container's path to its prose length on the host's other pages, which is weighted
        equally with its length on this page. `template_classes` lists the positions in `page.parts` of the members
        of each valid template class.
        """
        prose_chars = self.prose(candidate_blocks)
        h1_containers = {
            self.slot[block.element]
            for block in candidate_blocks
            if block.element.tag == "h1"
        }

        def score_container(container: Element) -> float:
            base_score = prose_chars[container] + typical_prose_chars.get(
                container.path, prose_chars[container]
            )
            if self._article[container]:
                return _MARKED_FACTOR * base_score + _ARTICLE_CHARS
            return (
                _MARKED_FACTOR * base_score
                if container in h1_containers
                else base_score
            )

        containers = (
            element
            for element in self.elements
            if element.tag in CONTAINER_TAGS and element not in self.furniture
        )
        main_container = max(containers, key=score_container)
        selected = {self._article[main_container] or main_container}
        if self._article[main_container] is None:
            selected |= self._fellow_slots(
                main_container, candidate_blocks, template_classes, h1_containers
            )
        for element in self.elements:
            if (
                element.parent in selected
                or element.parent is main_container.parent
                and self._continues(main_container, element)
            ):
                selected.add(element)
        return self._without_menus(
            [block for block in candidate_blocks if block.element in selected],
            main_container,
        )

    def _fellow_slots(
        self,
        main_container: Element,
        candidate_blocks: list[TextBlock],
        template_classes: Sequence[Sequence[int]],
        h1_containers: set[Element],
    ) -> set[Element]:
        """Return the containers in the template class of `main_container` with more prose than link and template text.

        If `main_container` has no <h1>, its siblings of the same kind are also considered, or all of its siblings if
        it belongs to no template class.
        """
        position = next(
            position
            for position, part in enumerate(self.page.parts)
            if part is main_container
        )
        class_members = [
            self.page.parts[member]
            for positions in template_classes
            if position in positions
            for member in positions
        ]
        related = {part for part in class_members if type(part) is Element}
        if main_container not in h1_containers:
            siblings = (
                element
                for element in self.elements
                if element.parent is main_container.parent
            )
            related.update(
                sibling
                for sibling in siblings
                if not class_members or sibling.step == main_container.step
            )
        # Exclude ancestors, which would pull in the whole page.
        ancestor = main_container
        while (ancestor := ancestor.parent) is not None:
            related.discard(ancestor)

        prose_chars = self.prose(candidate_blocks)
        total_chars = Counter()
        for block in self.content:
            total_chars[self.slot[block.element]] += (
                block.prose_chars + block.link_chars
            )
        return {
            container
            for container in related
            if 2 * prose_chars[container] > total_chars[container]
        }

    def _wrappers(self) -> set[Element]:
        """Return the elements that wrap the main content and so must not be treated as boilerplate.

        These enclose <main>, an <article> with an <h1>, or a container with an <h1> and most of the page's prose.
        """
        prose_chars = self.prose(self.page.blocks())
        wrappers = set()
        half_total_chars = prose_chars.total() / 2
        for element in self.elements:
            wrapper = element if element.tag == "main" else None
            container = self.slot[element]
            if element.tag == "h1":
                wrapper = self._article[element] or (
                    container.parent
                    if prose_chars[container] > half_total_chars
                    else None
                )
            while wrapper is not None and wrapper not in wrappers:
                wrappers.add(wrapper)
                wrapper = wrapper.parent
        return wrappers

    def _heads_article(self, element: Element) -> bool:
        header = self.slot[element]
        in_header = (
            element.tag in HEADING_TAGS
            and header.tag == "header"
            and header.parent not in self.furniture
        )
        return in_header and self._article[element] is not None

    def _continues(self, container: Element, sibling: Element) -> bool:
        """Check whether `container` is outside any <article> and `sibling` is an <h1> or has the same tag and class."""
        return self._article[container] is None and (
            sibling.tag == "h1" or sibling.step == container.step != container.tag
        )

    def _without_menus(
        self, blocks: list[TextBlock], main_container: Element
    ) -> Iterator[TextBlock]:
        """Filter out menus: lists or nested containers in which over two thirds of the text is link text."""
        containers = [
            (
                block.element.parent
                if block.element.tag == "li"
                else self.slot[block.element]
            )
            for block in blocks
        ]
        excess_link_chars = Counter()
        for container, block in zip(containers, blocks):
            excess_link_chars[container] += block.link_chars - 2 * block.prose_chars
        return (
            block
            for container, block in zip(containers, blocks)
            if container is main_container or excess_link_chars[container] <= 0
        )
