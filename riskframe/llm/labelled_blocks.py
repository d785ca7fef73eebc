"""Small labelled table of page blocks from which the main text classifier is trained.

Each page is a list of (markup, label): 1 for a block of the article, 0 for a block around
it, None for markup without text. Joined in order, the markup is the page. All pages are
made up.
"""

from __future__ import annotations

LABELLED_PAGES: list[list[tuple[str, int | None]]] = [
    [
        ("<html><head><title>Bridge opens</title></head><body>", None),
        ("<nav><ul><li><a href='/'>Home</a></li>", 0),
        ("<li><a href='/news'>Local news</a></li>", 0),
        ("<li><a href='/sport'>Sport</a></li></ul></nav>", 0),
        ("<div class='ad'>Buy new winter tyres at half the price this week only.</div>", 0),
        ("<article><h1>New bridge opens after four years of work</h1>", 1),
        ("<p>The bridge over the river was opened to traffic on Monday. Thousands of people walked across it before the first cars were let through at noon.</p>", 1),
        ("<p>It rained.</p>", 1),
        ("<p>According to <a href='/council'>the council</a> the work cost less than planned, and the old bridge will be taken down in spring.</p></article>", 1),
        ("<footer>&copy; The Daily Example, all rights reserved</footer></body></html>", 0),
    ],
    [
        ("<body><header>The Example Gazette</header>", 0),
        ("<main><h2>Soup for cold days</h2>", 1),
        ("<p>Cut the onions, fry them in butter until they are soft, and add the carrots, the potatoes and a litre of stock. Let it all boil for half an hour.</p>", 1),
        ("<ul><li>Salt</li>", 1),
        ("<li>Pepper</li></ul>", 1),
        ("<p>Serve hot.</p>", 1),
        ("<div class='comments'><p>I made this soup yesterday and my whole family asked for more, so thank you very much for the recipe!</p>", 0),
        ("<p>Too salty.</p></div></main>", 0),
        ("<aside><p>The ten best pans that our readers bought this year, tested by cooks.</p>", 0),
        ("<a href='/pans'>See all pans</a></aside></body>", 0),
    ],
    [
        ("<div id='menu'><a href='/a'>Start</a> <a href='/b'>Products</a> <a href='/c'>Contact</a></div>", 0),
        ("<div class='cookie-notice'>We use cookies to make this site better for you. By reading on you agree to that.</div>", 0),
        ("<div><h1>How tides work</h1>", 1),
        ("<p>The moon pulls at the water of the oceans, and on the side of the earth that faces it the water rises by up to several metres in narrow bays.</p>", 1),
        ("<p>On the far side the water rises too, as the earth itself is pulled away from it. That is why most coasts see two high tides a day.</p>", 1),
        ("<p>Storms can add to this.</p></div>", 1),
        ("<form><p>Your name and your address for our weekly letter</p>", 0),
        ("<button>Send</button></form>", 0),
        ("<div><a href='/1'>Why the sky is blue</a></div>", 0),
        ("<div><a href='/2'>How ice floats on water</a></div>", 0),
        ("<div class='footer'>Published by the Example Science Club</div>", 0),
    ],
    [
        ("<table><tr><td><a href='/one'>One</a></td>", 0),
        ("<td><a href='/two'>Two</a></td></tr></table>", 0),
        ("<h1>Minutes of the spring meeting</h1>", 1),
        ("<p>The chair opened the meeting at seven and thanked everybody for coming in spite of the snow. Last year's accounts were read and agreed without a vote against.</p>", 1),
        ("<p>Repairs to the roof are to begin in May. Two members will ask for offers and report to the board before the end of the month.</p>", 1),
        ("<p><a href='/next'>Next page</a></p>", 0),
        ("<p><a href='/top'>Back to top</a></p>", 0),
    ],
    [
        ("<nav><a href='/'>Start</a></nav>", 0),
        ("<article><h1>Found: grey cat</h1>", 1),
        ("<p>Near the station.</p>", 1),
        ("<p><a href='/cat.jpg'>Picture of the cat</a></p>", 1),
        ("<div class='share'>Tell your friends</div></article>", 0),
        ("<footer>Example Town Notice Board</footer>", 0),
    ],
    [
        ("<body class='no-sidebar has-banner'><div class='content with-sidebar' style='overflow: hidden'>", None),
        ("<div class='article-header'><h1>How bees find their way home</h1></div>", 1),
        ("<p title='hidden paths'>Bees learn the landmarks around their hive on short flights, and later steer by the sun even when clouds hide most of the sky.</p>", 1),
        ("<p>They also count.</p></div>", 1),
        ("<div class='site-footer'>Printed for the members of the Example Bee Club</div></body>", 0),
    ],
    # Pages without telling names: the blocks' words and links have to decide.
    [
        ("<div><a href='/'>Home</a> <a href='/garden'>Garden</a> <a href='/kitchen'>Kitchen</a></div>", 0),
        ("<div>This site uses cookies. By using it you agree to our terms.</div>", 0),
        ("<div><a href='/terms'>Read the terms</a></div>", 0),
        ("<div><h1>When to plant tomatoes</h1>", 1),
        ("<p>Tomatoes do not stand frost, so the young plants stay inside until the middle of May. Put them near a bright window and water them a little every day.</p>", 1),
        ("<p>Once the nights are warm, dig holes as deep as your hand and half a metre apart, and set one plant into each of them.</p>", 1),
        ("<p>Water them well.</p>", 1),
        ("<p>After a week the plants have taken root, and you can bind them to sticks so that the wind does not break them when they carry fruit.</p></div>", 1),
        ("<div><a href='/beans'>When to plant beans</a></div>", 0),
        ("<div>Copyright 2020 Example Garden Club. All rights reserved.</div>", 0),
    ],
    [
        ("<div>Home</div>", 0),
        ("<div>News</div>", 0),
        ("<div>Weather</div>", 0),
        ("<div>Contact us</div>", 0),
        ("<div>Buy two pairs of shoes and pay for one!</div>", 0),
        ("<div>Only today</div>", 0),
        ("<h2>Ferry stops for repairs</h2>", 1),
        ("<p>The ferry between the two islands will not run for the next three weeks, as its engine has to be taken out and repaired on the mainland.</p>", 1),
        ("<p>A smaller boat takes passengers without cars twice a day. Tickets that were bought before stay valid until the end of the year, the company said.</p>", 1),
        ("<p>Dogs travel free.</p>", 1),
        ("<div><a href='/more'>More from the islands</a></div>", 0),
        ("<div>Example Island Paper, Harbour Street 1</div>", 0),
        ("<div>All rights reserved</div>", 0),
    ],
    [
        ("<table><tr><td>Start</td>", 0),
        ("<td>Pictures</td>", 0),
        ("<td>Guest book</td></tr></table>", 0),
        ("<p>We use cookies to count our visitors.</p>", 0),
        ("<p><a href='/ok'>That is fine</a></p>", 0),
        ("<h1>Our walk along the old railway</h1>", 1),
        ("<p>We started at the station at eight in the morning, when fog still lay over the fields, and followed the rails to the first of the four tunnels.</p>", 1),
        ("<p>It was dark.</p>", 1),
        ("<p>Behind the last tunnel the path leaves the forest, and from the <a href='/bridge'>stone bridge</a> one sees the whole valley with its three villages and the lake.</p>", 1),
        ("<p><a href='/walks'>Other walks</a></p>", 0),
        ("<p><a href='/maps'>Maps</a></p>", 0),
        ("<p>New boots at half price in our shop</p>", 0),
        ("<p>Made by the Example Walkers</p>", 0),
    ],
    [
        ("<div><a href='/'>Start</a></div>", 0),
        ("<article><h1>Lost: blue scarf</h1>", 1),
        ("<p>On the bus.</p>", 1),
        ("<p>Last Friday.</p>", 1),
        ("<p>Please call.</p></article>", 1),
        ("<div>Example Town Notice Board</div>", 0),
        ("<div>All rights reserved</div>", 0),
    ],
    [
        ("<div><a href='/'>Front page</a></div>", 0),
        ("<div><a href='/letters'>Letters</a></div>", 0),
        ("<div>We and our partners store cookies on your device to show you adverts that suit you and to count our readers. You can change this at any time.</div>", 0),
        ("<div><a href='/yes'>Accept all</a></div>", 0),
        ("<div><a href='/no'>Settings</a></div>", 0),
        ("<h1>A letter from the lighthouse</h1>", 1),
        ("<p>The storm came at night and took the old boat with it.</p>", 1),
        ("<p>In the morning we found the oars on the beach, but nothing else.</p>", 1),
        ("<p>My brother says that he will build a new one before summer.</p>", 1),
        ("<p>I do not believe him, as he said the same about the roof.</p>", 1),
        ("<p>Still, the lamp burns, and the ships find their way past the rocks.</p>", 1),
        ("<div><a href='/2'>Second letter</a></div>", 0),
        ("<div><a href='/3'>Third letter</a></div>", 0),
        ("<div>Order the book with all letters now and get a map of the coast for free, as long as we have any left in our shop.</div>", 0),
        ("<div><a href='/shop'>To the shop</a></div>", 0),
        ("<div>Copyright Example Press</div>", 0),
    ],
    [
        ("<p>Search</p>", 0),
        ("<p>Log in</p>", 0),
        ("<p>Basket</p>", 0),
        ("<h2>How to sharpen a knife</h2>", 1),
        ("<p>Lay the stone in water for ten minutes until no more bubbles rise.</p>", 1),
        ("<p>Hold the blade at a flat angle and draw it over the stone from heel to tip, ten times on each side, without pressing hard.</p>", 1),
        ("<p>Then turn the stone and do the same on its fine side.</p>", 1),
        ("<p>Wipe the blade dry and try it on a sheet of paper.</p>", 1),
        ("<p>Free delivery from two knives</p>", 0),
        ("<p>Imprint</p>", 0),
        ("<p>Privacy</p>", 0),
        ("<p>Example Knives, all prices with tax</p>", 0),
    ],
    [
        ("<main><h1>Opening hours</h1>", 1),
        ("<p>Monday to Friday</p>", 1),
        ("<p>Eight to six</p>", 1),
        ("<p>Closed on Sundays</p>", 1),
        ("<p>On holidays the library opens at ten, and the reading room on the first floor stays closed.</p></main>", 1),
        ("<div>Example Library</div>", 0),
        ("<div>Mill Lane 4</div>", 0),
    ],
]
